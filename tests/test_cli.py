"""End-to-end tests for the command-line interface."""

import pytest

from mealspark.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, **options) -> str:
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_named_query_writes_parquet_output(spark, run, small_data_dir, tmp_path):
    run("query", name="audit_meal_log", tables=small_data_dir, output=tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 9


def test_unknown_query_exits_and_lists_valid_choices(run, capsys):
    with pytest.raises(SystemExit):
        run("query", name="nothing", tables="anywhere")
    assert "calories_by_food" in capsys.readouterr().err
