"""End-to-end CLI tests, from ingesting a dataset to querying it by name."""

from unittest.mock import Mock

import pytest

from portal_lake import cli
from portal_lake.plans.registry import PLANS
from portal_lake.sources.portal import PortalClient
from tests.fake_portal import TOKEN, FakePortal
from tests.helpers import (
    PORTAL,
    descriptor,
    write_files,
    collect_sorted_rows,
    dataset_table_path,
)


@pytest.fixture(autouse=True)
def portal(spark, monkeypatch: pytest.MonkeyPatch) -> FakePortal:
    fake_portal = FakePortal()
    client_factory = Mock(
        side_effect=lambda **kwargs: PortalClient(**kwargs, transport=fake_portal),
        timeout=60,
        attempts=5,
    )
    monkeypatch.setattr(cli, "PortalClient", client_factory)
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    monkeypatch.setenv(cli.TOKEN_VARIABLE, TOKEN)
    return fake_portal


def test_ingest_query_and_verify(spark, lake, portal, tmp_path, capsys):
    root_args = ["--root", lake.folder.root]
    output_path = str(tmp_path / "total")
    ingest_args = [
        "ingest",
        *root_args,
        "--portal",
        PORTAL,
        "--schema",
        "city",
        "--readers",
        "2",
        "ab-12",
    ]
    portal.publish(descriptor("ab-12", {"n": "bigint"}), [{"n": "1"}, {"n": "2.5"}])
    assert cli.main(ingest_args) == 1
    assert "failed" in capsys.readouterr().out

    assert cli.main([*ingest_args, "--type", "n=double", "--show", "0"]) == 0
    assert cli.main(["tables", *root_args]) == 0
    tables_output = capsys.readouterr().out
    assert (
        "Title of ab-12" in tables_output
        and lake.folder.uri(dataset_table_path("ab-12")) in tables_output
    )

    assert (
        cli.main(
            [
                "sql",
                *root_args,
                "--table",
                "city.ab_12",
                "--output",
                output_path,
                "SELECT sum(n) FROM city.ab_12",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(3.5,)]

    assert cli.main(["verify", *root_args]) == 0
    write_files(lake, {f"{dataset_table_path('ab-12')}/stray.parquet": "stray"})
    assert cli.main(["verify", *root_args]) == 1


def test_default_ingest_supports_undo_compaction_and_retention_listing(
    lake, portal, capsys
):
    root_args = ["--root", lake.folder.root]
    for row_count in (40, 3):
        portal.publish(
            descriptor("d", {"n": "bigint"}), [{"n": str(n)} for n in range(row_count)]
        )
        assert (
            cli.main(
                ["ingest", *root_args, "--portal", PORTAL, "--page-size", "2", "d"]
            )
            == 0
        )
    assert cli.main(["undo", *root_args, "--portal", PORTAL, "d"]) == 0
    assert len(lake.folder.data_files(dataset_table_path("d"))) > 1
    assert (
        cli.main(["compact", *root_args, dataset_table_path("d")])
        == cli.main(["verify", *root_args])
        == 0
    )
    assert (
        len(lake.folder.data_files(dataset_table_path("d"))),
        lake.read(dataset_table_path("d")).count(),
    ) == (1, 40)

    capsys.readouterr()
    assert cli.main(["retention", *root_args]) == 0
    retention_output = capsys.readouterr().out
    assert (
        retention_output.count(dataset_table_path("d")) == 2
        and "catalog/entries/00000001-full" in retention_output
    )


def test_runs_plan_by_name(spark, lake, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    path_args = ["--data-dir", str(awkward_dir), "--root", lake.folder.root]
    assert (
        cli.main(["run", "descriptor_save", *path_args, "--output", output_path]) == 0
    )
    assert (
        lake.folder.exists("descriptors")
        and not spark.read.parquet(output_path).isEmpty()
    )
    assert cli.main(["run", "step_reliability", *path_args]) == 0


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            ["sql", "--table", "unknown", "SELECT 1"],
            "no table PublicHealth.sdoh.unknown",
        ),
        (["rollback", dataset_table_path("d")], "no earlier version"),
        (["ingest", "--portal", PORTAL, "--type", "n=int", "d"], "cannot store int"),
        (
            ["ingest", "--portal", PORTAL, "--format", "delta", "d"],
            "needs the Delta Lake connector",
        ),
    ],
)
def test_invalid_command_exits_with_error_message(lake, caplog, command, message):
    assert cli.main([*command, "--root", lake.folder.root]) == 2
    assert message in caplog.text


def test_lists_all_plans_with_descriptions(capsys):
    cli.main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(PLANS)
