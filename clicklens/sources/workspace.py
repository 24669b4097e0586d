"""Run SQL statements against stored tables and named intermediate results."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from clicklens.sources.tables import Tables, quote_identifier


class SqlWorkspace:
    """Exposes each stored table, with all of its columns, as a temp view of the same name.

    Views are registered in an isolated session that copies the caller's configuration, so the caller's views are
    neither visible nor overwritten.
    """

    def __init__(self, tables: Tables):
        self._spark = tables.spark.newSession()
        for key, value in (
            tables.spark.conf.getAll.items() - self._spark.conf.getAll.items()
        ):
            if self._spark.conf.isModifiable(key) or not key.startswith("spark."):
                self._spark.conf.set(key, value)
        self._tables = Tables(self._spark, tables.folder)
        self._unopened = {name.lower(): name for name in tables.names()}
        self._names = set(self._unopened)

    def table_names(self) -> list[str]:
        """Return the names of the stored tables and registered results available to queries."""
        return sorted(self._names)

    def name_result(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a temp view. It stays lazy, so Spark can optimize across statements."""
        if df.sparkSession is not self._spark:
            # A global temp view is the only way to share a query plan between sessions.
            df.createGlobalTempView(global_view := f"clicklens_{uuid.uuid4().hex}")
            df = self._spark.table(
                f"{self._spark.conf.get('spark.sql.globalTempDatabase')}.{global_view}"
            )
        df.createOrReplaceTempView(quote_identifier(name))
        self._names.add(name.lower())
        self._unopened.pop(name.lower(), None)

    def run(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement, binding its ``:name`` parameters. Unknown tables or columns raise immediately."""
        # Reading a table triggers a file listing, so defer registration until a statement might reference it.
        text = f"{statement} {parameters}".lower().replace("``", "`")
        for name in [
            name
            for lower_name, name in self._unopened.items()
            if lower_name in text or "show" in text.split()
        ]:
            self.name_result(name, self._tables.whole(name))
        return self._spark.sql(statement, dict(parameters or {}))
