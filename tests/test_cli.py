import json

import pytest

from tests.support.comparing import collect_rows
from tillhouse.catalogue import get_all_jobs
from tillhouse.cli import main
from tillhouse.settings import build_etl_arguments, read_settings


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_run_parses_typed_parameters_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "top_products",
            small_dir,
            "year=2024",
            "by_list_price=true",
            "--save",
            output_path,
        ]
    )
    expected_df = get_all_jobs()["top_products_by_list_price"](spark, small_dir, 2024)
    assert collect_rows(spark.read.parquet(output_path)) == collect_rows(expected_df)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "no_such_job", "data"], "no job no_such_job"),
        (["run", "kpi_summary", "data", "month=3"], "it takes: year, category"),
        (["run", "kpi_summary", "data", "year=last"], "must be of type int"),
        (["etl", "no_such_file.json"], "No such file"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_settings_configure_sources_and_reject_unknown_keys(
    spark, tmp_path, monkeypatch
):
    # The URLs and password are dummy values.
    monkeypatch.setenv("SHOP_PASSWORD", "not-a-real-password")
    settings = {
        "output_dir": "out",
        "api": {
            "base_url": "https://api.example.com",
            "endpoints": ["/users"],
            "retry": {"attempts": 5},
        },
        "database": {
            "url": "jdbc:postgresql://db.example.com/shop",
            "properties": {"password": "${SHOP_PASSWORD}"},
            "queries": [{"name": "returns", "sql": "SELECT * FROM returns"}],
        },
    }
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps(settings))
    sources = build_etl_arguments(spark, read_settings(str(settings_path)))["sources"]
    assert sources.database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(sources)
    assert (sources.retry_policy.attempts, sources.queries[0].name) == (5, "returns")

    settings_path.write_text(json.dumps(settings | {"csv_folder": "drop"}))
    with pytest.raises(ValueError, match="Unknown settings.*csv_folder"):
        read_settings(str(settings_path))
