from unittest.mock import patch

import pytest

from basketloom import cli
from basketloom.plans import file_job
from basketloom.plans.file_job import FileJob
from basketloom.sources import model_files
from tests import examples
from tests.helpers import read_single_file, stopping_at, write_text


@pytest.fixture
def inputs(tmp_path):
    write_text(tmp_path / "D.dat", examples.TRANSACTIONS)
    write_text(tmp_path / "U.dat", examples.USERS)
    return tmp_path


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_runs_example_and_refuses_to_overwrite(command, inputs, output, capsys):
    assert command("files", inputs, output, "--min-support", examples.SUPPORT) == 0
    assert read_single_file(output / "freqItemset") == examples.ITEMSET_LINES
    assert read_single_file(output / "recommends") == examples.EXPECTED_RECOMMENDATIONS

    assert command("files", inputs, output) == 1
    assert "refusing to overwrite" in capsys.readouterr().err
    assert read_single_file(output / "recommends") == examples.EXPECTED_RECOMMENDATIONS


def test_cli_runs_query(spark, command, awkward, output):
    assert command("query", "support_threshold", awkward.folder, output) == 0
    assert spark.read.parquet(str(output)).collect() == awkward.support_threshold()


def test_rejects_invalid_arguments_before_writing_output(spark, tmp_path, output):
    write_text(tmp_path / "D.dat", examples.TRANSACTIONS)
    with pytest.raises(FileNotFoundError, match="U.dat"):
        FileJob(spark, str(tmp_path), str(output)).run()
    with pytest.raises(ValueError, match="within 0 to 1"):
        FileJob(spark, str(tmp_path), str(output), min_support=9.2)
    assert not output.exists()


def test_resume_completes_interrupted_run_without_remining(spark, inputs, output):
    job = FileJob(spark, str(inputs), str(output), examples.SUPPORT)
    with stopping_at(model_files, "write_recommendations"):
        job.resume()
    # Simulate the partial output that a store without atomic renames could leave behind.
    (output / "recommends").mkdir()
    write_text(
        output / "recommends" / "part-00000", examples.EXPECTED_RECOMMENDATIONS[:3]
    )

    with patch.object(file_job, "mine", side_effect=AssertionError("mined again")):
        assert job.resume() == ["recommends"]
        mtimes = {path: path.stat().st_mtime_ns for path in output.rglob("*")}
        assert job.resume() == []
    assert {path: path.stat().st_mtime_ns for path in output.rglob("*")} == mtimes
    assert read_single_file(output / "freqItemset") == examples.ITEMSET_LINES
    assert read_single_file(output / "recommends") == examples.EXPECTED_RECOMMENDATIONS

    write_text(inputs / "U.dat", examples.USERS[::-1])
    assert job.resume() == ["recommends"]
    assert (
        read_single_file(output / "recommends")
        == examples.EXPECTED_RECOMMENDATIONS[::-1]
    )


def test_resume_recomputes_when_input_or_support_changes(spark, inputs, output):
    def mine_itemsets(support):
        FileJob(spark, str(inputs), str(output), support).resume(stop_after_mining=True)
        return read_single_file(output / "freqItemset")

    assert mine_itemsets(0.8) == ["1"]
    assert mine_itemsets(0.7) == ["1", "2"]
    write_text(
        inputs / "D.dat", [line.replace("2", "9") for line in examples.TRANSACTIONS]
    )
    assert mine_itemsets(0.7) == ["1", "9"]
