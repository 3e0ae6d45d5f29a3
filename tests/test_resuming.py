"""A refresh reuses the tables of an interrupted run only if it would produce the same output."""

from datetime import date

import pytest

from tests.support.site import Site
from yieldgap.operators.ledger import Sources
from yieldgap.schemas import LONG, make_struct
from yieldgap.sources import inbox
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.store import ACTUALS, ESTIMATES, Store, Table
from yieldgap.sources.unfinished import resumable

NUMBERS = Table("numbers", make_struct(id=LONG))


def stop(*_):
    raise InterruptedError("made to stop")


def test_resumed_refresh_skips_decoding_and_still_runs_audit(
    spark, tmp_path, monkeypatch
):
    site, audited_counts = Site(spark, tmp_path), []
    site.drop_rates()
    may = site.drop_earnings(date(2025, 5, 15), eps=5.0)
    with pytest.raises(InterruptedError):
        site.refresh(audit=stop)
    assert site.store.current().number == 0

    monkeypatch.setattr(inbox, "decode_workbooks", stop)
    report = site.refresh(
        audit=lambda draft: audited_counts.append(draft.read(ACTUALS).count())
    )
    assert (report.counts, audited_counts) == ({"rates": 1, "read": 1}, [6])
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {"2025-Q2": 5.0}
    assert (
        site.files_in("archive")
        == set(read_manifests(site.store.current()).first().prev_files)
        == {may}
    )


def test_recomputes_on_changed_inputs_changed_settings_or_corrupt_files(
    spark, tmp_path
):
    def triggers_write(df, settings):
        draft = Store(spark, tmp_path).current().draft()
        calls = []

        def write_tables():
            calls.append(draft.write(NUMBERS, df))
            return df

        with pytest.raises(InterruptedError), resumable(
            draft, write_tables, [df], settings
        ) as result_df:
            assert (
                sorted(result_df.collect())
                == sorted(draft.read(NUMBERS).collect())
                == df.collect()
            )
            stop()
        return bool(calls)

    assert triggers_write(spark.range(3), None) and not triggers_write(
        spark.range(3), None
    )
    assert triggers_write(spark.range(1, 4), None) and triggers_write(
        spark.range(3), Sources("publisher", "bank")
    )
    for part_file in tmp_path.glob("numbers/*/*.parquet"):
        part_file.write_bytes(b"")
    assert triggers_write(spark.range(3), None)
