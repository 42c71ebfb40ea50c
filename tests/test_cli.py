"""The command-line jobs run end to end on small inputs."""

from eventgate.__main__ import main
from eventgate.plans import common, loads
from eventgate.sources import storage


def test_report_metrics_and_register(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    table = loads.table_over_events(spark, data_dir, "cli")
    main(["report", "--table", table.path])
    assert "distinct_events" in capsys.readouterr().out

    log = storage.fresh_folder(spark, "cli-progress")
    common.read(spark, data_dir, "progress_lines").select("line").write.text(log)
    main(["metrics", "--progress-log", log])
    assert "busy_batches" in capsys.readouterr().out

    out = storage.fresh_folder(spark, "cli-contracts")
    main([
        "register",
        "--contracts", f"{data_dir}/schema_versions.parquet",
        "--candidates", f"{data_dir}/schema_candidates.parquet",
        "--out", out,
    ])
    registered = spark.read.parquet(out)
    assert registered.count() > common.registry(spark, data_dir).count()
