"""Row-by-row reference implementations that compute the expected final output tables of the streaming jobs."""

from collections import defaultdict
from datetime import datetime

from tests.support import Dataset, sort_rows


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat((text or "")[:19])
    except ValueError:
        return None
    return timestamp if str(timestamp) == text[:19] else None


def _count_impressions_and_clicks(labels_by_key: dict[tuple, list]) -> list[tuple]:
    return sort_rows(
        (*key, len(labels), labels.count(1)) for key, labels in labels_by_key.items()
    )


def click_totals(dataset: Dataset) -> list[tuple]:
    parent_by_category = dict(dataset.rows("categories"))
    category_by_ad = {ad.ad_id: ad.category_id for ad in dataset.rows("ads")}
    labels_by_key = defaultdict(list)
    for impression in dataset.rows("impressions"):
        category_id = category_by_ad.get(impression.ad_id)
        if impression.object_type == 3 and category_id in parent_by_category:
            labels_by_key[
                category_id, impression.position, parent_by_category[category_id]
            ].append(impression.is_click)
    return _count_impressions_and_clicks(labels_by_key)


def daily_clicks(dataset: Dataset) -> list[tuple]:
    search_lookup = {
        search.search_id: (
            search.search_ts and search.search_ts.date(),
            search.category_id,
        )
        for search in dataset.rows("searches")
    }
    labels_by_key = defaultdict(list)
    for impression in dataset.rows("impressions"):
        if impression.object_type == 3 and impression.is_click in (0, 1):
            labels_by_key[
                *search_lookup.get(impression.search_id, (None, None)),
                impression.position,
            ].append(impression.is_click)
    return _count_impressions_and_clicks(labels_by_key)


def user_activity(dataset: Dataset) -> list[tuple]:
    sources_by_user = defaultdict(list)
    timestamps_by_user = defaultdict(list)
    for source in ("visits", "phone_requests"):
        for user_id, _, date_text in dataset.rows(source):
            sources_by_user[user_id].append(source)
            timestamps_by_user[user_id].append(parse_timestamp(date_text))
    return sort_rows(
        (
            user_id,
            sources.count("visits"),
            sources.count("phone_requests"),
            max(filter(None, timestamps_by_user[user_id]), default=None),
        )
        for user_id, sources in sources_by_user.items()
        if user_id is not None
    )


def hourly_visits(dataset: Dataset) -> list[tuple]:
    visits_by_hour = defaultdict(set)
    for user_id, ad_id, date_text in dataset.rows("visits"):
        if timestamp := parse_timestamp(date_text):
            visits_by_hour[timestamp.replace(minute=0, second=0)].add(
                (user_id, ad_id, timestamp)
            )
    return sort_rows(
        (hour, len(visits), len({user_id for user_id, *_ in visits} - {None}))
        for hour, visits in visits_by_hour.items()
    )


def clicks_with_searches(dataset: Dataset) -> list[tuple]:
    search_lookup = {
        search.search_id: (
            search.user_id,
            search.search_ts,
            search.category_id,
            search.is_logged_on,
        )
        for search in dataset.rows("searches")
    }
    return sort_rows(
        (
            impression.impression_id,
            impression.search_id,
            impression.ad_id,
            impression.position,
            *search_lookup[impression.search_id],
        )
        for impression in dataset.rows("impressions")
        if impression.is_click == 1 and impression.search_id in search_lookup
    )
