"""End-to-end CLI tests using real CSV files."""

from __future__ import annotations

import pytest

from paceline.cli import main
from paceline.schemas import BYTE_ORDER_MARK, THRESHOLD_CHANGES_SCHEMA
from paceline.session import temporary_settings
from paceline.sinks.store import Store
from paceline.sinks.transactions import MODULE_SETTING, TARGET_SETTING, Connector
from tests.building import at, frame, rows_of

TELEMETRY_HEADER = (
    BYTE_ORDER_MARK + "Device ID,Speed (km/h),Power (watts),Elevation (m)\r\n"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``@name`` to a path under ``tmp_path``."""
    monkeypatch.setattr("paceline.cli.build_session", lambda *_: spark)
    for folder, text in {
        "riders": BYTE_ORDER_MARK + "Device ID,Cyclist,Threshold Speed\n1,Åda,30\n",
        "rides": TELEMETRY_HEADER + '1,29,100,5\r\n,,,\r\n"1",31,,6\r\n2,50,1,1\r\n',
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "first.csv").write_text(text, encoding="utf-8", newline="")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_load_publish_consume_and_show(run, spark, tmp_path, capsys):
    run("load-registry --uploads @riders --target @registry")
    run("publish --uploads @rides --store @stream")
    run(
        "consume --records @stream --thresholds @registry --store @zones --checkpoint @checkpoint"
    )
    run("show items --store @zones --output @items")
    run("show quarantine --store @zones")
    items = rows_of(
        spark.read.parquet(str(tmp_path / "items")),
        "cyclist",
        "speed_km_per_h",
        "power_watts",
        "zone",
    )
    assert items == [("Åda", 29, 100, "Safe zone"), ("Åda", 31, 0, "Red zone")]
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "Data inserted successfully!",
            "Published 3 records.",
            "unregistered_device",
        )
    )


def test_forward_calls_configured_send_function(run, tmp_path, monkeypatch):
    def send(messages) -> None:
        with open(tmp_path / "sent.txt", "a") as file:
            file.writelines(messages)

    monkeypatch.setattr(f"{__name__}.send", send, raising=False)
    run("publish --uploads @rides --store @stream")
    run(
        f"forward total_outbox --store @stream --progress @progress --send {__name__}:send"
    )
    assert (tmp_path / "sent.txt").read_text() == "Total records added: 3."


def test_watch_registry_rejects_duplicate_registration(run, spark, tmp_path):
    watch_command = (
        "watch registry --uploads @riders --store @registry --checkpoint @checkpoint"
    )
    (tmp_path / "riders" / "empty.csv").write_text("")
    run(watch_command)
    (tmp_path / "riders" / "again.csv").write_text(
        "Threshold Speed,Cyclist,Device ID\n20,New,2\n20,Again,1\n"
    )
    run(watch_command)
    registry = Store(spark, str(tmp_path / "registry"))
    outcomes = rows_of(registry.read("upload_outcomes"), "outcome", "rows_inserted")
    assert outcomes == [("conflict", 0), ("loaded", 0), ("loaded", 1)]
    assert rows_of(registry.read("thresholds"), "cyclist", "line_no") == [("Åda", 2)]


def test_load_registry_writes_to_configured_database(run, spark, tmp_path):
    db_path = str(tmp_path / "riders.db")
    with temporary_settings(
        spark, {MODULE_SETTING: "sqlite3", TARGET_SETTING: db_path}
    ):
        run("load-registry --uploads @riders --target database:riders")
    assert Connector("sqlite3", db_path).execute("SELECT * FROM riders") == [
        (1, "Åda", 30)
    ]


def test_run_all_then_live_job_backfill_and_query(run, spark, tmp_path, awkward_dir):
    run("run-all --registry @riders --telemetry @rides --folder @all")
    run(
        "live counts --input @all/stream --thresholds @all/registry --store @counts --checkpoint @checkpoint"
    )
    run("backfill --records @all/stream --thresholds @all/registry --store @history")
    run(f"query shard_backlog --tables {awkward_dir} --output @backlog")
    assert rows_of(Store(spark, str(tmp_path / "counts")).read("counts")) == [(3, 2)]
    assert Store(spark, str(tmp_path / "history")).read("zone_history").count() == 2
    assert spark.read.parquet(str(tmp_path / "backlog")).count() == 5
    with pytest.raises(SystemExit, match="needs --thresholds"):
        run("live counts --input @all/stream --store @counts --checkpoint @checkpoint")


def test_erase_purges_devices_from_all_stores_and_pipeline_resumes_after_compaction(
    run, spark, tmp_path, capsys
):
    def dump_tables() -> str:
        tables = [
            store.read(table)
            for store in stores
            for table in store.tables()
            if table != "erasure_log"
        ]
        return str([table.collect() for table in tables])

    (tmp_path / "riders" / "leaver.csv").write_text(
        "Device ID,Cyclist,Threshold Speed\n7070707,Leaver,30\n"
    )
    (tmp_path / "rides" / "leaver.csv").write_text(
        "Device ID,Speed (km/h)\n7070707,31\n7070707,32\n8080808,9\n"
    )
    removals = [
        (n, at(0), "remove", device, None, None)
        for n, device in enumerate([7070707, 8080808])
    ]
    frame(spark, removals, THRESHOLD_CHANGES_SCHEMA).write.parquet(
        str(tmp_path / "changes")
    )
    run("run-all --registry @riders --telemetry @rides --folder @all")
    stores = [
        Store(spark, f"{tmp_path}/all/{name}")
        for name in ("registry", "stream", "zones")
    ]
    removed_ids = "7070707", "8080808"
    assert all(device_id in dump_tables() for device_id in removed_ids)
    for store in stores:
        run(f"erase --changes @changes --store {store.root.path}")
    remaining_data = dump_tables()
    assert not any(
        identifier in remaining_data for identifier in (*removed_ids, "Leaver")
    )
    assert "zones/items/edition=1 " in capsys.readouterr().out

    run("compact --store @all/zones")
    (tmp_path / "rides" / "later.csv").write_text("Device ID,Speed (km/h)\n1,44\n")
    run("run-all --registry @riders --telemetry @rides --folder @all")
    assert rows_of(stores[2].read("items"), "speed_km_per_h") == [(29,), (31,), (44,)]
    assert stores[2].read("quarantine").count() == 1


def test_ingest_then_infer_table_and_repair_metrics(run, spark, tmp_path, capsys):
    input_args = "--registry-files @riders --telemetry-files @rides"
    run(
        f"ingest {input_args} --registry @registry --stream @stream --checkpoint @checkpoint"
    )
    run("infer-table --records @stream --store @typed")
    assert "Speed (km/h): string" in capsys.readouterr().out
    run(
        "live rider-metrics --input @stream --thresholds @registry --store @metrics --checkpoint @live"
    )
    run(
        "repair-metrics --store @metrics --thresholds @registry --stream-has-ended --output @repaired"
    )
    assert spark.read.parquet(str(tmp_path / "repaired")).isEmpty()
