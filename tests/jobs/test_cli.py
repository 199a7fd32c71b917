"""Tests for the CLI and the text file pipeline it runs."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cartlore.cli import main
from cartlore.jobs.settings import RunSettings
from cartlore.jobs.text_run import TextRun
from cartlore.queries import recommendations
from cartlore.queries.catalog import parse_parameters
from tests.support import plain
from tests.support.failures import Crash
from tests.support.frames import at, collect_rows, read_output_lines

# Synthetic test data; each input has one intentionally malformed line.
BASKETS = ["9 10 5", "9 10", "9 3", "1,2", "10 3", "9 10 3 3"]
PROFILES = ["9", "3", "9 10", "", "9 10 3", "5", "77 3"]
ITEMSETS = ["10", "10 9", "3", "3 10", "3 9", "9"]
EXPECTED_RECOMMENDATIONS = ["10", "9", "3", "0", "0", "0", "9"]


def forbid_mining():
    return patch.object(RunSettings, "mine", side_effect=AssertionError("mined"))


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner for the sample text files, with all directories under ``tmp_path``."""
    (tmp_path / "in" / "U.dat").mkdir(parents=True)
    for name, lines in {
        "D.dat": BASKETS,
        "U.dat/1": PROFILES[:2],
        "U.dat/2": PROFILES[2:],
    }.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    folders = [str(tmp_path / name) for name in ("in", "out", "temp")]
    return lambda name, *options: main(
        [name, *folders, "--min-support", "0.4", *options]
    )


def test_run_writes_both_outputs_and_does_not_overwrite(
    spark, command, tmp_path, caplog
):
    assert command("run") == 0
    assert "5 baskets hold 6 frequent itemsets" in caplog.text
    assert command("run", "--min-support", "0.9") == 1
    assert read_output_lines(tmp_path / "out" / "Freq") == ITEMSETS
    assert read_output_lines(tmp_path / "out" / "Rec") == EXPECTED_RECOMMENDATIONS
    for name, bad_record in {
        "D.dat": ("D.dat", 4, "1,2"),
        "U.dat": ("2", 2, ""),
    }.items():
        quarantine = spark.read.parquet(str(tmp_path / "temp" / "quarantine" / name))
        assert list(collect_rows(quarantine, "file_name", "line_no", "line")) == [
            bad_record
        ]


def test_mine_then_recommend_matches_full_run(spark, command, tmp_path):
    assert command("mine", "--n-groups", "2") == 0
    assert command("recommend", "--n-profile-partitions", "3") == 0
    assert read_output_lines(tmp_path / "out" / "Rec") == EXPECTED_RECOMMENDATIONS
    baskets = [list(map(int, line.split())) for line in BASKETS if "," not in line]
    saved_rules = spark.read.parquet(str(tmp_path / "temp" / "model-*" / "rules"))
    rules = collect_rows(saved_rules, "antecedent", "consequent", "confidence")
    assert sorted(rules) == sorted(plain.rules(plain.itemsets(baskets, 0.4)))


def test_strict_mode_reports_first_malformed_line_and_writes_nothing(
    command, tmp_path, caplog
):
    assert command("run", "--strict") == 1
    assert "D.dat line 4: not_integer" in caplog.text
    assert not (tmp_path / "out").exists()


def test_strict_mode_validates_profiles_before_mining_and_allows_retry(
    command, tmp_path
):
    (tmp_path / "in" / "D.dat").write_text(
        "\n".join(line for line in BASKETS if "," not in line)
    )
    with forbid_mining():
        assert command("run", "--strict") == 1
    (tmp_path / "in" / "U.dat" / "2").write_text("9 10\n")
    assert command("run", "--strict") == 0
    assert read_output_lines(tmp_path / "out" / "Rec") == EXPECTED_RECOMMENDATIONS[:3]


@pytest.mark.parametrize("finish", ["run", "recommend"])
def test_resume_after_writing_itemsets_skips_mining(command, tmp_path, finish):
    with patch.object(
        TextRun, "write_recommendations", side_effect=Crash
    ), pytest.raises(Crash):
        command("run")
    with forbid_mining():
        assert command(finish) == 0
    assert read_output_lines(tmp_path / "out" / "Freq") == ITEMSETS
    assert read_output_lines(tmp_path / "out" / "Rec") == EXPECTED_RECOMMENDATIONS


@pytest.mark.parametrize("output", ["Freq", "Rec"])
def test_crash_during_write_leaves_no_partial_output(command, tmp_path, output):
    original_write = DataFrameWriter.text

    def write_and_crash(writer, path):
        original_write(writer, path)
        if output in path.removeprefix(f"file:{tmp_path}"):
            raise Crash(path)

    with patch.object(DataFrameWriter, "text", write_and_crash), pytest.raises(Crash):
        command("run")
    assert not (tmp_path / "out" / output).exists()
    with forbid_mining():
        assert command("run") == 0
    assert read_output_lines(tmp_path / "out" / "Freq") == ITEMSETS
    assert read_output_lines(tmp_path / "out" / "Rec") == EXPECTED_RECOMMENDATIONS


def test_rejects_model_mined_with_different_baskets_or_thresholds(
    command, tmp_path, caplog
):
    assert command("mine") == 0
    assert command("recommend", "--min-support", "0.5") == 1
    (tmp_path / "in" / "D.dat").write_text("9 77\n")
    with forbid_mining():
        assert [command(name) for name in ("mine", "run", "recommend")] == [1, 1, 1]
    assert "no rules for this D.dat" in caplog.text
    folders = [str(tmp_path / name) for name in ("in", "new", "temp")]
    assert [main([name, *folders]) for name in ("mine", "recommend")] == [0, 0]
    assert read_output_lines(tmp_path / "new" / "Rec") == [
        "77",
        "0",
        "77",
        "0",
        "77",
        "0",
        "9",
    ]


def test_empty_basket_file_yields_zero_for_every_profile(command, tmp_path):
    (tmp_path / "in" / "D.dat").write_text("")
    assert command("run") == 0
    assert read_output_lines(tmp_path / "out" / "Freq") == []
    assert read_output_lines(tmp_path / "out" / "Rec") == ["0"] * len(PROFILES)


def test_missing_profiles_fail_before_mining(spark, tmp_path):
    (tmp_path / "D.dat").write_text("1 2\n")
    assert (
        main(["run", str(tmp_path), str(tmp_path / "out"), str(tmp_path / "temp")]) == 1
    )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments",
    [
        "run in out",
        "run in out temp --min-support 1.2",
        "tables in out --n-groups 0",
        "query unknown in out",
        "query top_k_itemsets in out size=3",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_tables_command_writes_three_tables(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    assert (
        main(["tables", str(data_dir), str(tmp_path), "--min-confidence", "0.7"]) == 0
    )
    names = ("itemsets", "rules", "recommendations")
    itemsets, rules, recommendations = (
        spark.read.parquet(str(tmp_path / name)) for name in names
    )
    assert not itemsets.isEmpty()
    assert min(collect_rows(rules, "confidence")) >= (0.7,)
    assert (
        recommendations.count()
        == spark.read.parquet(str(data_dir / "profiles.parquet")).count()
    )


def test_listed_query_runs_by_name_with_parameters(
    spark, sample_data, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert "rank_encoded_baskets(output, min_support)" in capsys.readouterr().out
    paths = [
        str(sample_data / "sf0.001"),
        str(tmp_path / "result"),
        f"output={tmp_path}",
    ]
    assert main(["query", "rank_encoded_baskets", *paths, "min_support=1"]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "result",
        "codes",
        "dictionary",
    }
    assert list(collect_rows(spark.read.parquet(paths[1]), "ranks")) == [("",)]


def test_parameter_types_are_inferred_from_defaults():
    sweep = recommendations.threshold_sweep
    backtest = recommendations.backtest_recommendations
    assert parse_parameters(sweep, ["supports=0.1,1"]) == {"supports": (0.1, 1.0)}
    assert parse_parameters(backtest, ["cutoff=2025-01-06"]) == {"cutoff": at(0)}
