"""Tests for text input and output. All lines are synthetic; some are deliberately malformed."""

import re
from pathlib import Path

import pandas as pd
import pytest

from tests import support
from tests.support import rows, parametrize_queries
from tests.test_fit import assert_round_log, expected_rounds
from tierfold import FitParams, OrderedChunks, cli
from tierfold.plans import jobs
from tierfold.queries import runs, text, text_sql
from tierfold.sources import files
from tierfold.sources.report import write_report
from tierfold.sources.text import InvalidLineError, read_lines, write_lines

TWO_ROUNDS_PARAMS = FitParams(k=2, chunking=OrderedChunks(0.5, 0.5))


def read_text_output(folder):
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def read_parsed_lines(data_dir):
    return (
        support.run_sql(text_sql.PARSE_POINT_LINES, data_dir)
        .sort_by("line_no")
        .to_pandas()
    )


@pytest.fixture
def points_file(tmp_path):
    lines = [f"{i},0,{100 * (i % 2) + i % 3},{50 * (i % 2) + i % 5}" for i in range(40)]
    lines[7] = "7,0,1+1,2"
    path = tmp_path / "points.txt"
    path.write_text("\n".join([*lines, "40,0,9000,9000"]))
    return str(path)


def test_line_order_is_preserved_across_files_and_splits(spark, out):
    lines = [(i, "" if i % 50 == 0 else f"line\r{i},é\r") for i in range(3000)]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with support.settings(spark, small_partitions_conf):
        df = spark.createDataFrame(lines[::-1], "line_no bigint, line string")
        path = write_lines(df, ["line_no"], out, "text")
        assert len(list(Path(path).glob("part-*"))) > 1
        assert sorted(map(tuple, read_lines(spark, path).collect())) == lines


def test_report_format(spark, out):
    schema = (
        "round_no int, ds_points long, cs_clusters long, cs_points long, rs_points long"
    )
    counts = spark.createDataFrame([(10, 5, 1, 2, 0), (9, 2, 0, 0, 1)], schema)
    labels = spark.createDataFrame(
        [(10, -1), (2, 0), (0, 3)], "pos long, cluster_id long"
    )
    write_report(counts, labels.union(labels), "pos", out)
    path = write_report(counts, labels, "pos", out, single_file=True)
    assert len(list(Path(path).glob("part-*"))) == 1
    assert read_text_output(path) == (
        "The intermediate results:\nRound 9: 2,0,0,1\nRound 10: 5,1,2,0\n"
        "\nThe clustering results:\n0,3\n2,0\n10,-1\n"
    )


@parametrize_queries(text.cluster_text_to_report, on=["awkward_dir", "large_dir"])
def test_text_report_contains_round_counts_and_labels(outcome, data_dir):
    report = outcome.frame("ordinal")
    assert list(report.ordinal) == list(report.index)
    assert read_text_output(f"{outcome.folder}/report") == "\n".join(report.line) + "\n"
    lines = list(report.line)
    blank_idx = list(report.line).index("")
    assert (lines[0], lines[blank_idx + 1]) == (
        "The intermediate results:",
        "The clustering results:",
    )

    ground_truth = read_parsed_lines(data_dir)
    valid_line_nos = set(ground_truth.line_no)
    line_nos = sorted(support.read_pandas_table(data_dir, "point_lines").line_no)
    labels = dict(map(int, line.split(",")) for line in lines[blank_idx + 2 :])
    assert list(labels) == [
        i for i, line_no in enumerate(line_nos) if line_no in valid_line_nos
    ]
    assert set(labels.values()) <= set(range(-1, 10))

    matches = [
        re.fullmatch(r"Round (\d+): (\d+),(\d+),(\d+),(\d+)", line)
        for line in lines[1:blank_idx]
    ]
    columns = ["round_no", "ds_points", "cs_clusters", "cs_points", "rs_points"]
    log = pd.DataFrame([match.groups() for match in matches], columns=columns).astype(
        int
    )
    assert_round_log(
        log.eval("points_seen = ds_points + cs_points + rs_points"), len(valid_line_nos)
    )
    assert log.ds_points.iloc[-1] == sum(label != -1 for label in labels.values())
    assert (
        len(valid_line_nos) < 10_000
        or support.main_group_nmi(ground_truth.label, [*labels.values()]) >= 0.8
    )


@parametrize_queries(text.evaluate_labelled_text, on=["awkward_dir"])
def test_every_valid_line_is_scored_against_its_label(outcome, data_dir):
    result = outcome.frame("line_no")
    ground_truth = read_parsed_lines(data_dir)
    assert result[["line_no", "label"]].equals(ground_truth[["line_no", "label"]])
    assert list(result.round_no) == expected_rounds(len(ground_truth))
    labelled = result.dropna()
    score = support.read_pandas_table(outcome.folder, "score")
    assert list(score.points) == [len(labelled)] and set(result.nmi) == set(score.nmi)
    assert score.nmi[0] == pytest.approx(
        support.nmi(labelled.label, labelled.cluster_id)
    )


@parametrize_queries(text.text_fit_nmi, on=["large_dir"])
def test_text_clustering_meets_nmi_threshold(outcome, data_dir):
    # The default seeding needs about 10,000 points, which only the largest text dataset has.
    (score,) = outcome.frame("points").itertuples()
    true_labels = support.run_sql(text_sql.PARSE_POINT_LINES, data_dir)["label"]
    assert score.points == len(true_labels.drop_null()) and score.nmi >= 0.8


def test_cluster_text_infers_dimensions_and_quarantines_invalid_lines(
    spark, points_file, out, tmp_path, monkeypatch
):
    # Use an isolated folder, as other applications may stage tables in the session's shared one.
    monkeypatch.setattr(files, "shared_folder", lambda _, folder=str(tmp_path): folder)
    report = read_text_output(
        jobs.cluster_text(spark, points_file, TWO_ROUNDS_PARAMS, out)
    )
    assert not any((tmp_path / "tierfold-scratch").iterdir())
    labels = dict(
        map(int, line.split(",")) for line in report.split("results:\n")[2].split()
    )
    assert labels.pop(40) == -1 and len(labels) == 39
    assert all(label == labels[index % 2] for index, label in labels.items())
    assert {labels[0], labels[1]} == {0, 1}
    quarantine = support.read_pandas_table(out, "quarantine").to_numpy().tolist()
    assert quarantine == [[7, "7,0,1+1,2", "bad_number", 4, 2]]


@pytest.mark.parametrize(
    ("k", "complaint"), [(0, "at least 1"), (13, "exceeds the 12 points")]
)
def test_invalid_k_raises_descriptive_error(spark, points_file, out, k, complaint):
    with pytest.raises(ValueError, match=complaint):
        jobs.cluster_text(spark, points_file, k, out)


def test_strict_mode_reports_first_invalid_line(spark, points_file, awkward_dir, out):
    with pytest.raises(InvalidLineError, match="line 7 is not a point: bad_number"):
        jobs.cluster_text(spark, points_file, 2, out, strict=True)
    with pytest.raises(InvalidLineError, match=r"line \d+ is not a point"):
        text.quarantine_point_lines(spark, awkward_dir, out, strict=True)


@parametrize_queries(text.quarantine_point_lines, on=["awkward_dir"])
def test_quarantine_keeps_lines_unchanged(outcome, data_dir):
    rejected = (
        support.read_pandas_table(outcome.folder, "quarantine")
        .set_index("line_no")
        .line
    )
    original = (
        support.read_pandas_table(data_dir, "point_lines").set_index("line_no").line
    )
    assert rejected.equals(original[rejected.index])


def test_scoring_overwrites_previous_output(spark, small_dir, awkward_dir, out):
    text.score_text_to_labels(spark, small_dir, out)
    scored = sorted(
        text.score_text_to_labels(spark, awkward_dir, out).dropna().collect()
    )
    assert read_text_output(f"{out}/labels") == "".join(
        f"{r.line_no},{r.cluster_id}\n" for r in scored
    )


def test_command_line(spark, points_file, awkward_dir, tmp_path, capsys):
    model_dir, scores_dir, fit_dir, finish_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    options = ["--chunk-fraction", "0.5", "--min-group-size", "1", "--score"]
    cli.run(spark, ["cluster-text", points_file, "2", model_dir, *options])
    assert "mutual information: 0.0 over 40 labelled lines" in capsys.readouterr().out
    assert read_text_output(f"{model_dir}/report").startswith(
        "The intermediate results:\nRound 1: 12,0,0,0\n"
    )
    cli.run(spark, ["score-text", points_file, model_dir, scores_dir])
    assert read_text_output(f"{scores_dir}/labels").endswith("\n40,-1\n")
    cli.run(
        spark, ["fit", f"{awkward_dir}/points.parquet", "3", fit_dir, "--mahalanobis"]
    )
    assert len(support.read_pandas_table(fit_dir, "rounds")) == 5
    cli.run(spark, ["finish-run", awkward_dir, finish_dir, "--single-file"])
    expected = runs.finish_run_report(spark, awkward_dir)
    assert rows(read_lines(spark, f"{finish_dir}/report")) == rows(expected)


def test_command_line_discovers_clusters_and_scores_outliers(
    spark, awkward_dir, tmp_path
):
    points_path = f"{awkward_dir}/points.parquet"
    valid_count = len(support.read_valid_rows(awkward_dir))
    options = [
        "--chunk-fraction",
        "0.7",
        "--min-group-size",
        "15",
        "--min-share",
        "0.02",
    ]
    cli.run(spark, ["discover", points_path, "1", f"{tmp_path}/found", *options])
    assert len(support.read_pandas_table(f"{tmp_path}/found", "events")) > 1
    cli.run(spark, ["outliers", points_path, "5", f"{tmp_path}/rated"])
    row_counts = [
        len(support.read_pandas_table(f"{tmp_path}/rated", t))
        for t in ("outlier_factors", "quarantine")
    ]
    assert row_counts == [
        valid_count,
        len(support.read_pandas_table(awkward_dir, "points")) - valid_count,
    ]
