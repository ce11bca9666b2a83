import pytest

from earshot.llm.__main__ import main


def test_writes_report_to_output_path(spark, small_dir, tmp_path):
    main(["quality_ablations", small_dir, f"--output={tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").filter("n_rescued > 0").count() > 0


def test_training_shards_requires_folder_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["training_shards", small_dir])
    assert "--folder" in capsys.readouterr().err
