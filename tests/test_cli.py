import pytest

from pedalcast import Forecaster, cli


def test_train_on_csv_then_predict_from_csv(spark, tmp_path):
    # Synthetic CSV export: three rides at each of ten stations in the 08:00 hour of every day.
    ride_lines = [
        f"A,{station},2025-04-{day:02d} 08:15"
        for day in range(1, 11)
        for station in range(10)
        for _ in range(3)
    ]
    (tmp_path / "rides.csv").write_text(
        "\n".join(["city,start_station_id,hour_ts", *ride_lines])
    )
    (tmp_path / "requests.csv").write_text(
        "target_hour_start,city\n2025-04-12 08:00,A\n2025-04-12 03:00,A\n"
    )
    model_dir = str(tmp_path / "model")
    output_path = str(tmp_path / "forecasts")

    training_args = ["--max-rounds", "2", "--learning-rate", "0.6"]
    cli.main(
        [
            "train",
            "--csv",
            str(tmp_path / "rides.csv"),
            "--model-dir",
            model_dir,
            *training_args,
        ]
    )
    request_args = ["--requests", str(tmp_path / "requests.csv"), "--format", "csv"]
    cli.main(
        ["predict", "--model-dir", model_dir, *request_args, "--result", output_path]
    )

    assert Forecaster.load(spark, model_dir).booster.settings.max_rounds == 2
    morning_row, night_row = (
        spark.read.parquet(output_path).orderBy("line_id").collect()
    )
    assert night_row.prediction < 0.1 < 2 < morning_row.prediction


def test_runs_job_by_name_with_job_specific_options(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "spells")
    cli.main(
        [
            "station_idle_spells",
            "--data-dir",
            small_dir,
            "--min-hours",
            "100",
            "--result",
            output_path,
        ]
    )
    assert (
        min(row.idle_hours for row in spark.read.parquet(output_path).collect()) >= 100
    )


def test_serving_job_requires_model_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["forecast_next_day", "--data-dir", "anywhere"])
    assert "required: --model-dir" in capsys.readouterr().err
