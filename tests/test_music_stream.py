"""The music stream equals the batch staging, also after a stop in the middle of publishing a batch."""

from __future__ import annotations

import pytest
from compare import diff_rows
from fixtures import fixture_sources
from pyspark.errors import StreamingQueryException

from salesmart.plans import staging
from salesmart.sources.store import MartStore
from salesmart.streaming import music


def run(spark, base: str, src) -> None:
    invoices, lines = (
        spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/{name}")
        for name, table in (("invoices", src.music_invoices), ("lines", src.music_invoice_items)))
    music.start_daily_sales_music(invoices, lines, f"{base}/out", f"{base}/checkpoint").awaitTermination()


def feed(base: str, src) -> None:
    """Lines first, then invoices from the latest to the first, whose day thus changes last; copies are re-sent."""
    for low, high in ((1, 4), (5, 99), (1, 2)):
        (src.music_invoice_items.where(f"invoice_line_id between {low} and {high}").coalesce(1)
         .write.mode("append").parquet(f"{base}/in/lines"))
    for low, high in ((99, 99), (5, 8), (2, 4), (1, 2)):
        (src.music_invoices.where(f"invoice_id between {low} and {high}").coalesce(1)
         .write.mode("append").parquet(f"{base}/in/invoices"))


def test_stream_resumes_after_a_stop_before_a_commit(spark, scratch_dir, monkeypatch):
    src = fixture_sources(spark)
    feed(scratch_dir, src)
    commit = MartStore.commit

    def stop_at_third(store, version):
        if version == 3:
            raise RuntimeError("stopped")
        commit(store, version)

    monkeypatch.setattr(MartStore, "commit", stop_at_third)
    with pytest.raises(StreamingQueryException):
        run(spark, scratch_dir, src)
    monkeypatch.setattr(MartStore, "commit", commit)
    run(spark, scratch_dir, src)
    got = [tuple(r) for r in music.read_daily_sales_music(spark, f"{scratch_dir}/out").collect()]
    want = [tuple(r) for r in staging.daily_sales_music(src).collect()]
    assert len(want) == 5 and diff_rows(got, want) == []
