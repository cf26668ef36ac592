import pyarrow.parquet as pq

from reelindex.cli import main
from reelindex.sinks.keyed_table import document_table
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    write_tables,
)


def test_list_describes_each_job(capsys):
    main(["list"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert jobs["film_documents"].startswith("Full load")
    assert "saved_searches" not in jobs


def test_full_load_then_polling_then_streaming_share_one_index(spark, tmp_path, out):
    def write_film(title, updated_at):
        return write_tables(
            tmp_path / "source",
            film_work=[{"id": "f", "title": title, "updated_at": updated_at}],
        )

    def read_indexed_titles():
        return document_table(spark, f"{out}/index").read().select("title")

    source = write_film("loaded", timestamp_at(0))
    main(
        [
            "run",
            "film_documents",
            "--source",
            source,
            "--output",
            out,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").select("title"), [("loaded",)]
    )

    write_film("polled", timestamp_at(1))
    path_args = ["--index", f"{out}/index", "--state", f"{out}/state"]
    main(["sync", "--source", source, *path_args, "--cycles", "2", "--pause", "0"])
    assert_same_rows(read_indexed_titles(), [("polled",)])

    write_film("streamed", timestamp_at(1))
    inbox = tmp_path / "inbox" / "change_feed"
    inbox.mkdir(parents=True)
    pq.write_table(
        build_arrow_table(
            "change_feed", [(1, "film_work", "f", None, timestamp_at(2))]
        ),
        inbox / "0.parquet",
    )
    main(
        [
            "stream",
            "index",
            "--source",
            source,
            "--inbox",
            str(inbox.parent),
            "--output",
            out,
            "--drain",
        ]
    )
    assert_same_rows(read_indexed_titles(), [("streamed",)])


def test_bulk_load_uses_configured_endpoint(spark, tmp_path, out, monkeypatch):
    def make_fake_transport(url):
        assert url == "http://search.example"
        return lambda payload: b'{"items": [{"index": {"status": 200}}]}'

    monkeypatch.setattr("reelindex.cli.HttpTransport", make_fake_transport)
    source = write_tables(tmp_path / "source", film_work=[("f", "Title")])
    main(
        [
            "run",
            "bulk_load",
            "--source",
            source,
            "--output",
            out,
            "--endpoint",
            "http://search.example",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/outcomes").select("id", "status", "attempts"),
        [("f", 200, 1)],
    )
