import pytest

from cardsieve.cli import COMMANDS, main
from cardsieve.queries import feedback_sql, scoring_sql
from tests.compare import assert_rows_equal, run_duckdb_query


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_csv_ingest_train_score_and_drift_check_end_to_end(
    spark, tiny_data, folder, capsys
):
    csv_path = f"{folder}/drop/sample.csv"
    main(["sample-baseline", f"{tiny_data}/card_transactions.parquet", csv_path])
    main(["ingest", f"{folder}/drop", f"{folder}/loaded"])
    main(["profile", csv_path, f"{folder}/profile", "--file-format", "csv"])
    main(
        [
            "train",
            f"{folder}/loaded/payments",
            f"{folder}/models",
            "--trees",
            "3",
            "--first-rows",
            "60",
        ]
    )
    main(
        [
            "score",
            csv_path,
            f"{folder}/models",
            f"{folder}/scores",
            "--file-format",
            "csv",
        ]
    )
    assert (
        spark.read.parquet(f"{folder}/scores").count()
        == spark.read.parquet(f"{folder}/profile/shape").first().n_rows
    )
    main(
        [
            "check-drift",
            f"{folder}/drop",
            csv_path,
            f"{folder}/drift",
            "--exclude",
            "row_id,unix_time",
        ]
    )
    assert capsys.readouterr().out.count("no_data_drift_detected") == 9


def test_feed_publish_consume_and_store_end_to_end(spark, tiny_data, folder):
    main(["import-models", f"{tiny_data}/model_versions.parquet", f"{folder}/models"])
    main(["deploy", f"{folder}/models", "1"])
    main(
        [
            "publish",
            f"{tiny_data}/feed_responses.parquet",
            f"{folder}/in",
            f"{folder}/publisher",
        ]
    )
    main(
        [
            "consume",
            f"{folder}/in",
            f"{folder}/models",
            f"{folder}/scorer",
            "--prediction-topic",
            f"{folder}/out",
        ]
    )
    main(["store", f"{folder}/out", f"{folder}/store"])
    scored_df = spark.read.parquet(f"{folder}/scorer/predictions").filter(
        "model_version = 1"
    )
    assert scored_df.count() == sum(
        row["payments"]
        for row in run_duckdb_query(tiny_data, scoring_sql.RUN_FEED_TO_STORE)
    )
    assert (
        spark.read.parquet(f"{folder}/store/predictions").count()
        == scored_df.select("trans_num").dropna().distinct().count()
    )


def test_answer_and_verify_commands_write_output_tables(spark, tiny_data, folder):
    main(["import-models", f"{tiny_data}/model_versions.parquet", f"{folder}/models"])
    main(
        [
            "answer",
            f"{tiny_data}/score_requests.parquet",
            f"{folder}/models",
            f"{folder}/desk",
        ]
    )
    responses_df = spark.read.parquet(f"{folder}/desk/responses").drop("commit")
    assert_rows_equal(
        responses_df, run_duckdb_query(tiny_data, scoring_sql.ANSWER_SCORE_REQUESTS)
    )
    input_paths = [
        f"{tiny_data}/{name}.parquet" for name in ("verifications", "prediction_log")
    ]
    main(["verify", *input_paths, f"{folder}/verified"])
    verified_df = spark.read.parquet(f"{folder}/verified/predictions").dropna(
        subset="true_value"
    )
    assert verified_df.count() == len(
        run_duckdb_query(tiny_data, feedback_sql.MERGE_VERIFICATION_STREAM)
    )


@pytest.mark.usefixtures("spark")
def test_query_command_runs_named_query_and_rejects_unknown_name(tiny_data, capsys):
    main(["query", "fraud_rate", tiny_data])
    assert "fraud_pct" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="fraud_rate"):
        main(["query", "no_such_query", tiny_data])
