"""Tests for event-time sliding windows."""

from datetime import datetime, timedelta

import pytest
from pyspark import StorageLevel

from tests import support
from tests.support import make_arrivals_df, make_clusters, rows, parametrize_queries
from tierfold.queries import inputs, streams
from tierfold.streaming.windows import SlidingWindows, WindowStream

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
WINDOW_CONFIG = SlidingWindows(length=2 * HOUR, slide=HOUR, patience=HOUR)


@parametrize_queries(streams.stream_sliding_summaries)
def test_accounts_for_all_arrivals_and_evicts_state_at_watermark(
    spark, outcome, data_dir
):
    job = WindowStream(spark, outcome.folder, inputs.primary(spark, data_dir))
    valid = support.read_valid_rows(data_dir, "point_arrivals").query(
        "event_ts <= arrived_ts"
    )
    watermarks = valid.groupby("batch_no").event_ts.max().cummax() - 6 * HOUR
    late = valid[valid.event_ts <= valid.batch_no.map(watermarks.shift())]
    assert sorted(job.too_late().toPandas().delivery_id) == sorted(late.delivery_id)
    assert job.quarantine().count() == len(
        support.read_pandas_table(data_dir, "point_arrivals")
    ) - len(valid)

    recent = valid[valid.event_ts > watermarks.max()].drop_duplicates(
        ["point_id", "event_ts"]
    )
    assert job.remembered_arrivals() == len(recent) < len(valid) / 10
    open_window_ends = {row.end for row in job.open_windows().collect()}
    assert len(open_window_ends) <= 5 and min(open_window_ends) > watermarks.max()


def test_handles_boundaries_duplicates_late_data_and_crash_recovery(spark, out):
    class FailingWindowStream(WindowStream):
        def _add_up(self, version):
            super()._add_up(version)
            raise OSError("made-up failure")

    def event_time(hours):
        # Start before the Unix epoch, which is a watermark's initial value.
        return datetime(1969, 12, 31, 18) + hours * HOUR

    first_batch = [
        (1, 1, 1, event_time(0), 1.0),
        (3, 1, 2, event_time(3) + TICK, 2.0),
        (2, 1, 2, event_time(3) + TICK, 4.0),
    ]
    at_watermark = (4, 2, 3, event_time(2) + TICK, 8.0)
    after_watermark = (5, 2, 4, event_time(2) + 2 * TICK, 16.0)
    duplicate = (6, 2, 2, event_time(3) + TICK, 32.0)
    window_closing_event = (9, 3, 2, event_time(5), 64.0)
    invalid = [(7, 2, 5, None, 1.0), (8, 2, 6, datetime.max, 1.0)]
    out_of_order = [
        (10, 1, 7, event_time(4), 128.0),
        (11, 1, 8, event_time(4.5), 256.0),
    ]

    stream_args = spark, out, make_clusters([[0]], 1000), WINDOW_CONFIG
    with support.settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert WindowStream(*stream_args).windows().count() == 0
        with pytest.raises(OSError, match="made-up failure"):
            FailingWindowStream(*stream_args).process(
                make_arrivals_df(spark, [*first_batch, at_watermark]), epoch=0
            )
        job = WindowStream(*stream_args)
        job.process(make_arrivals_df(spark, [*first_batch, at_watermark]), epoch=0)
        job.process(
            make_arrivals_df(
                spark, [after_watermark, duplicate, *invalid, window_closing_event]
            ),
            epoch=1,
        )
        job.close()
        job.process(
            make_arrivals_df(spark, [*out_of_order, window_closing_event]), epoch=2
        )

    assert sorted(
        job.windows().select("start", "n", "sums", "closed_batch").collect()
    ) == [
        (event_time(-1), 1, [1.0], 1),
        (event_time(0), 1, [1.0], 1),
        (event_time(1), 1, [16.0], 3),
        (event_time(2), 2, [20.0], 3),
        (event_time(3), 2, [260.0], None),
        (event_time(4), 2, [320.0], None),
        (event_time(5), 1, [64.0], None),
    ]
    assert sorted(job.too_late().select("delivery_id", "behind").collect()) == [
        (4, 0),
        (10, 0),
    ]
    assert rows(job.quarantine().select("reason")) == [("future_time",), ("no_time",)]


def test_reads_micro_batch_once_and_accounts_for_edge_case_rows(spark, out):
    noon = datetime(2020, 1, 1, 12)
    duplicate = (1, 1, 1, noon, 1.0)
    null_id_rows = [(2, 1, None, noon, 2.0), (3, 1, None, noon, 4.0)]
    late = (4, 2, 2, noon - HOUR, 8.0)
    invalid = (5, 2, 3, noon, None)
    records = [
        duplicate,
        duplicate,
        *null_id_rows,
        late,
        late,
        invalid,
        (6, 3, 4, noon, 16.0),
    ]
    arrivals_df, read_counter = support.with_read_counter(
        make_arrivals_df(spark, records)
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        job = WindowStream(spark, out, make_clusters([[0]], 1000), WINDOW_CONFIG)
        job.process(arrivals_df, epoch=0)
    assert rows(job.windows().select("n", "sums")) == [(2, [3.0])] * 2
    assert rows(job.too_late().select("delivery_id")) == [(4,), (4,)]
    assert rows(job.quarantine().select("delivery_id")) == [(5,)]
    assert (
        read_counter.value == len(records)
        and arrivals_df.storageLevel == StorageLevel.NONE
    )


@pytest.mark.parametrize(
    "shape", [{"slide": 25 * HOUR}, {"patience": -HOUR}, {"patience": TICK}]
)
def test_rejects_invalid_window_config(shape):
    with pytest.raises(ValueError):
        SlidingWindows(**shape)
