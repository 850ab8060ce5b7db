import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import sorted_rows
from zonekit.llm.__main__ import main

# Synthetic chat turns.
TURNS = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi"), (2, 0, "user", None)]


def test_job_saves_full_result_and_does_not_overwrite(spark, tmp_path, capsys):
    turns_df = spark.createDataFrame(
        TURNS, "conv_id long, turn int, role string, text string"
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    output_path = str(tmp_path / "report")
    argv = [
        "conversation_digests",
        "--data",
        str(tmp_path),
        "--save",
        output_path,
        "--show",
        "1",
    ]
    main(argv)
    assert "only showing top 1 row" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    saved_df = spark.read.parquet(output_path).select(
        "conv_id", "n_turns", "loss_chars"
    )
    assert sorted_rows(saved_df.collect()) == [(1, 2, 2), (2, 1, 0)]


def test_help_lists_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicate_groups" in help_text and "read_table" not in help_text
