import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rankflow.sources.sinks import OutputHoldsInputError
from rankflow.sources import fs
from rankflow.plans import text_jobs
from rankflow.sources import sinks
from rankflow.sources.text import MalformedLinesError, parse_edge_lines, parse_state_lines, read_edge_list, read_rank_state, read_text_lines


def lines_df(spark, texts, key="file"):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], f"{key} STRING, line_no BIGINT, line STRING")


def test_edge_lines_whitespace_and_pairs(spark):
    parsed = parse_edge_lines(lines_df(spark, ["  3 4 5\t6\r", "", " \t", "1 2", "7 8 9", "a b c"]))
    edges = [(r["line_no"], r["pair_no"], r["src"], r["dst"]) for r in parsed.edges().collect()]
    assert sorted(edges) == [(1, 1, "3", "4"), (1, 2, "5", "6"), (4, 1, "1", "2"), (6, 1, "a b", "c")]
    bad = parsed.quarantine().collect()
    assert [(r["line_no"], r["line"]) for r in bad] == [(5, "7 8 9")]
    counts = parsed.counts().first()
    assert (counts["lines"], counts["blank_lines"], counts["bad_lines"], counts["edges"], counts["max_pairs"]) == (6, 2, 1, 4, 2)


def test_state_lines(spark):
    texts = ["1\t0.5\t\t3\t2\t\t", "4\t1.7\t\t\t\t", "4", "4 abc", "4 NaN", "5 Infinity", "6 3.5E-4", "", "7 1e400", "8 0x1p3"]
    parsed = parse_state_lines(lines_df(spark, texts, "snapshot"), keys=("snapshot", "line_no"))
    good = {r["vertex"]: (r["rank"], r["neighbors"]) for r in parsed.good().collect()}
    assert good == {"1": (0.5, ["3", "2"]), "4": (1.7, []), "6": (0.00035, [])}
    assert sorted(r["line_no"] for r in parsed.quarantine().collect()) == [3, 4, 5, 6, 9, 10]


def test_state_text_round_trip(spark, scratch):
    state = spark.createDataFrame(
        [("1", 0.33125407, ["2", "3"]), ("4", 1 / 3, []), ("x y", 3.5e-4, ["4", "4"])],
        "vertex STRING, rank DOUBLE, neighbors ARRAY<STRING>",
    ).where(F.col("vertex") != "x y")
    sinks.write_rank_state(state, f"{scratch}/state", 3)
    back = {r["vertex"]: (r["rank"], r["neighbors"]) for r in read_rank_state(spark, f"{scratch}/state").collect()}
    assert back == {"1": (0.33125407, ["2", "3"]), "4": (1 / 3, [])}


def test_ranking_files_are_globally_sorted(spark, scratch):
    ranks = spark.createDataFrame(
        [(str(i), float(i % 7)) for i in range(50)], "vertex STRING, rank DOUBLE"
    )
    sinks.write_ranking(ranks, f"{scratch}/ranking", 3)
    lines = sinks.read_lines_in_order(spark, f"{scratch}/ranking").orderBy("place").collect()
    got = [(ln["line"].split("\t")[0], float(ln["line"].split("\t")[1])) for ln in lines]
    assert got == sorted(got, key=lambda t: (-t[1], t[0]))
    assert [ln["place"] for ln in lines] == list(range(1, 51))
    # Writing again replaces the older result.
    sinks.write_ranking(ranks.limit(5), f"{scratch}/ranking", 2)
    assert spark.read.text(f"{scratch}/ranking").count() == 5


def test_refuses_to_overwrite_own_input(spark, scratch):
    spark.createDataFrame([("1 2",)], "value STRING").write.text(f"{scratch}/edges")
    edges = read_edge_list(spark, f"{scratch}/edges")
    state = edges.groupBy(F.col("src").alias("vertex")).agg(F.collect_list("dst").alias("neighbors")).withColumn("rank", F.lit(1.0))
    with pytest.raises(sinks.OutputHoldsInputError):
        sinks.write_rank_state(state, f"{scratch}/edges", 1)
    assert spark.read.text(f"{scratch}/edges").count() == 1


@pytest.mark.parametrize("output", ["state", "state_table", "quarantine"])
def test_a_job_refuses_an_output_folder_that_holds_its_tables(spark, scratch, output):
    tables = f"{scratch}/job/{output}/tables"
    # Made up for the test: one edge-list line.
    spark.createDataFrame([("f", 1, "a b")], "file STRING, line_no LONG, line STRING").write.parquet(f"{tables}/edge_lines.parquet")
    with pytest.raises(OutputHoldsInputError):
        text_jobs.init_rank_state(spark, tables, out_dir=f"{scratch}/job")
    assert spark.read.parquet(f"{tables}/edge_lines.parquet").count() == 1


def test_text_jobs_write_as_many_files_as_asked_for(spark, scratch):
    pairs = " ".join(f"v{i} v{(i * 7) % 50}" for i in range(50))
    spark.createDataFrame([("f", 1, pairs)], "file STRING, line_no LONG, line STRING").write.parquet(f"{scratch}/t/edge_lines.parquet")
    text_jobs.composite_rank_from_edge_files(spark, f"{scratch}/t", out_dir=f"{scratch}/job", num_files=3)
    lines = [r["value"].split("\t") for r in spark.read.text(f"{scratch}/job/ranking").collect()]
    assert len(fs.list_files(spark, f"{scratch}/job/ranking")) == 3
    assert len(lines) == 50


def test_malformed_lines_are_named_by_file_and_number(spark, scratch):
    """Blocks of a few bytes, so that files are read in many pieces."""
    lines = {"a.txt": [f"{i} {i + 1}" for i in range(300)], "b.txt": ["x y"] * 40}
    lines["a.txt"][123] = lines["a.txt"][297] = lines["b.txt"][0] = "1 2 3"
    Path(f"{scratch}/edges").mkdir()
    for name, rows in lines.items():
        Path(f"{scratch}/edges/{name}").write_text("\n".join(rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    try:
        assert read_text_lines(spark, f"{scratch}/edges").select("file", "block").distinct().count() > 8
        with pytest.raises(MalformedLinesError) as error:
            read_edge_list(spark, f"{scratch}/edges")
        assert [int(n) for n in re.findall(r"line (\d+)", str(error.value))] == [124, 298, 1]
        assert read_edge_list(spark, f"{scratch}/edges", bad_lines="drop").count() == 337
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_state_jobs_without_any_snapshot(spark, scratch):
    spark.createDataFrame([], "snapshot STRING, line_no LONG, line STRING").write.parquet(f"{scratch}/state_lines.parquet")
    jobs = [
        text_jobs.compare_snapshots_max_change, text_jobs.rank_contributions, text_jobs.incoming_rank, text_jobs.rank_one_round,
        text_jobs.iterate_state_rounds, text_jobs.resume_rank_from_state, text_jobs.finish_ranking, text_jobs.export_rank_state_text,
    ]
    for job in jobs:
        assert job(spark, scratch).collect() == []


def test_latest_snapshot_by_number(spark):
    names = ["run-000001/round-10", "run-000001/round-9", "run-000001/round-9", "other"]
    lines = spark.createDataFrame([(n,) for n in names], "snapshot STRING")
    assert text_jobs.latest_snapshots(lines) == ["run-000001/round-9", "run-000001/round-10"]


def test_a_ranking_is_computed_once_for_its_sorted_text(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def noted(batches):
        for rows in batches:
            computed.add(len(rows))
            yield rows

    ranks = spark.range(500).selectExpr("CAST(id AS STRING) AS vertex", "CAST(id % 3 AS DOUBLE) AS rank").mapInPandas(noted, "vertex STRING, rank DOUBLE")
    sinks.write_ranking(ranks, f"{scratch}/ranking", 4)
    assert computed.value == 500 and spark.read.text(f"{scratch}/ranking").count() == 500
