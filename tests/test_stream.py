"""The streaming ingest over files that arrive one after the other."""

from fixture import FEED_ROWS, feed_row, raw_inputs

from epiframe.plans.context import CaseData
from epiframe.plans.ingest import load_feed
from epiframe.sources.csv import CSV_OPTIONS
from epiframe.streaming.ingest_stream import start_ingest_stream, streamed_facts, streamed_rejects


def sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    # Made-up reports: id 1 comes again in the second and the third file, there twice.
    later = [
        feed_row(report, "01001", "M", "A15-A34", "2020/03/05 00:00:00", 1, 0, 0, line)
        for report, line in ((1, 13), (1, 14), (20, 15), (20, 16))
    ]
    inputs = raw_inputs(spark, [*FEED_ROWS, *later])
    data = CaseData(spark, inputs)
    source, root = str(tmp_path / "arrivals"), str(tmp_path / "ingest")

    def ingest():
        start_ingest_stream(spark, source, data.districts, data.groups, root).awaitTermination()

    for lines in ("line_no < 9", "line_no between 9 and 12", "line_no > 12"):
        inputs.case_feed.where(lines).write.mode("append").options(**CSV_OPTIONS, header="true").csv(source)
        ingest()
    # As if the last run had stopped after its work, before its progress was saved.
    (tmp_path / "ingest" / "_progress" / "commits" / "2").unlink()
    (tmp_path / "ingest" / "_progress" / "commits" / ".2.crc").unlink(missing_ok=True)
    ingest()

    assert len(list((tmp_path / "ingest" / "facts" / "batch=2").glob("attempt=*"))) == 2
    whole = load_feed(inputs.case_feed, data.districts, data.groups)
    assert sorted_rows(streamed_facts(spark, root)) == sorted_rows(whole.facts)
    rejects = sorted_rows(streamed_rejects(spark, root))
    assert rejects == sorted_rows(whole.rejects)
    assert [r[0] for r in rejects if r[2] == "duplicate_id"] == [12, 13, 14, 16]
