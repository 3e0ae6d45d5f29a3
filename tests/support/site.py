"""An isolated test environment with its own inbox, archive and store."""

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.workbooks import (
    Cells,
    earnings_book,
    earnings_file_name,
    quarter_end,
    rate_book,
    to_xlsx,
)
from yieldgap.plans.refresh import RefreshReport, refresh
from yieldgap.sources.store import Store, Table


class Site:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.inbox = root / "in box"
        self.archive = root / "archive"
        self.store = Store(spark, root / "store")
        self.inbox.mkdir()

    def drop(self, name: str, content: Cells | bytes, index_id: str = "a") -> str:
        (self.inbox / index_id).mkdir(exist_ok=True)
        (self.inbox / index_id / name).write_bytes(
            content if isinstance(content, bytes) else to_xlsx(content)
        )
        return name

    def drop_earnings(self, day: date, index_id: str = "a", **options) -> str:
        return self.drop(
            earnings_file_name(day), earnings_book(day, **options), index_id
        )

    def drop_rates(self, index_id: str = "a", name: str = "real-rate.xlsx") -> str:
        return self.drop(
            name,
            rate_book((quarter_end(date(2020, 1, 1), n), 1.5) for n in range(28)),
            index_id,
        )

    def refresh(self, **options) -> RefreshReport:
        return refresh(
            self.spark, str(self.inbox), self.store.root, str(self.archive), **options
        )

    def stored(self, table: Table, key_column: str, value_column: str) -> dict:
        return dict(
            self.store.current().read(table).select(key_column, value_column).collect()
        )

    def files_in(self, directory: str) -> set[str]:
        return {path.name for path in (self.root / directory).glob("*/*")}
