"""Small synthetic test corpora. All words, languages and insults are fictional."""

import random
import zlib
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "ka": "ka ki ku ta ti na no ra".split(),
    "zo": "zö sch ber lüm gel wur pf eng".split(),
}
INSULTS = "blorphead grubwit snivelox".split()
# Column names the operators use internally, added to every table to expose name collisions.
CONFLICTING_COLUMNS = "score held_out row group key payload part block node label found overlap coded ids size".split()


@dataclass(frozen=True)
class Corpus:
    folder: str

    @classmethod
    def of(
        cls, folder: Path, documents=(), benchmark=(), labels=(), pages=()
    ) -> "Corpus":
        id_type, string_type = pa.int64(), pa.string()
        for name, rows, columns in (
            (
                "documents",
                documents,
                {"doc_id": id_type, "text": string_type, "lang": string_type},
            ),
            ("benchmark", benchmark, {"item_id": id_type, "text": string_type}),
            ("labels", labels, {"doc_id": id_type, "toxic": pa.int32()}),
            (
                "pages",
                pages,
                {"page_id": id_type, "url": string_type, "html": string_type},
            ),
        ):
            records = [
                dict(zip(columns, row, strict=True))
                | dict.fromkeys(CONFLICTING_COLUMNS, "x")
                for row in rows
            ]
            schema = pa.schema(
                columns | dict.fromkeys(CONFLICTING_COLUMNS, string_type)
            )
            (table_dir := folder / f"{name}.parquet").mkdir()
            for partition in range(3):
                pq.write_table(
                    pa.Table.from_pylist(records[partition::3], schema),
                    table_dir / f"{partition}.parquet",
                )
        return cls(str(folder))

    def rows(self, table: str, *columns: str) -> list[tuple]:
        values = (
            pq.read_table(f"{self.folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
        return list(zip(*values, strict=True))

    @property
    def texts(self) -> list[tuple[int | None, str]]:
        return [
            (doc_id, text or "")
            for doc_id, text in self.rows("documents", "doc_id", "text")
        ]


def assign_fold(doc_id: int | None, num_folds: int) -> int:
    return -1 if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def odd_corpus(folder: Path) -> Corpus:
    """Build a corpus with nulls, blank and very long texts, exact and near duplicates, repeated rows and conflicting columns."""
    rng = random.Random(7)
    documents = [
        (doc_id, generate_text(rng, rng.randint(30, 300), lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    toxic_ids = range(0, 120, 7)
    for doc_id, text, lang in documents[:: toxic_ids.step]:
        documents[doc_id] = (doc_id, " ".join([text, *rng.sample(INSULTS, 2)]), lang)
    item_text = generate_text(rng, 25)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 120_000)
    texts = [
        None,
        "",
        " ",
        " \t\n\r\x0b\x0c ",
        "12 + 34 = 46 !",
        "one",
        "Two  WORDS",
        "two\twords",
        "ku " * 500,
    ]
    texts += [
        "É é\u00a0x\u2003 y\x00z \x1c 😀",
        "it's <|endoftext|> we'll  \n\n  go",
        "b" + "a" * 30_001,
    ]
    texts += [
        " " * 5_000 + "x",
        long_text,
        long_text,
        long_text + " more",
        *(long_text[:n] for n in (256, 256, 257)),
    ]
    texts += [
        passage,
        passage.replace(" ", " \n"),
        passage + " ",
        passage.upper(),
        f"a {passage} b c {passage}",
    ]
    texts += [
        f"{generate_text(rng, 40)} {item_text.upper()}",
        item_text.replace(" ", ", "),
        "so a Short-Item here",
    ]
    texts += [" ".join(item_text.split()[:9]), " ".join(item_text.split()[9:18])]
    documents += [
        (1_000 - index, text, "ka" if index % 3 else None)
        for index, text in enumerate(texts)
    ]
    documents += [
        documents[1],
        documents[1],
        (2, generate_text(rng, 50), "ka"),
        (-(2**62), documents[3][1], "zo"),
    ]
    documents += [
        (None, documents[4][1], "ka"),
        (None, generate_text(rng, 80), "ka"),
        (None, None, None),
    ]
    benchmark = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, "short item"),
        (4, None),
        (5, "?!"),
        (None, "one"),
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(120)] + [
        (1, 0),
        (None, 1),
        (1_000, None),
        (5_000, 1),
    ]
    article = f"<article><p>{passage}<p>{long_text}</article>"
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", article),
        (3, "u", "<p>Fish &amp; chips 😀"),
        (3, "u", "<nav>x"),
    ]
    return Corpus.of(folder, documents, benchmark, labels, pages)
