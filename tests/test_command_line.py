"""Tests for the command-line task and job runners."""

from __future__ import annotations

import pytest

from reelgrid import fragment_tasks, tasks
from reelgrid.__main__ import main
from tests.support import assert_rows_equal, run_reference_sql, read_output_lines


@pytest.fixture
def inputs(tmp_path):
    # Synthetic test data; the last line of each file is intentionally malformed.
    contents = {
        "points": "0,0\n3,4\tlabel\n3,4\nnowhere\n",
        "zones": "-74.1,40.6,-73.9,40.8\r\n" * 2
        + "-73.9,40.6,-74.0,40.8\r\n3,4,0,0\r\n1,2\r\n",
        "trips": '"V;2011-01-05 15:00:00;;;;(-73.995,40.755)\n' * 3
        + "V;2011-01-20 12:30:00;;;;(-74.055,40.655)\nV;never;;;;(9,9)\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    return [str(tmp_path / name) for name in contents]


def test_tasks_overwrite_numbered_output_directories(spark, inputs, tmp_path):
    points, zones, trips = inputs
    (tmp_path / "out0").mkdir()
    (tmp_path / "out0" / "part-old").write_text("stale\n")
    expected = {
        ("RangeQuery", points, "3,4,1,1"): ["RangeQuery", "2"],
        ("rangequery", points, "-9,-9,-8,-8"): ["rangequery", "0"],
        ("rangejoinquery", points, zones): ["rangejoinquery", "3"],
        ("distancequery", points, "0,0", "5"): ["distancequery", "3"],
        ("distancejoinquery", points, points, "4.9"): ["distancejoinquery", "5"],
        ("HOTZONEANALYSIS", trips, zones): [
            '"-73.9,40.6,-74.0,40.8",3',
            '"-74.1,40.6,-73.9,40.8",8',
        ],
        ("hotcellanalysis", trips): ["-7400,4075,5", "-7406,4065,20"],
    }
    tasks.main([str(tmp_path / "out"), *(arg for task in expected for arg in task)])
    for task_index, lines in enumerate(expected.values()):
        assert read_output_lines(tmp_path / f"out{task_index}") == lines
        assert len(list((tmp_path / f"out{task_index}").glob("part-*.csv"))) == 1


@pytest.mark.parametrize(
    "words",
    [
        ["nearestquery", "points"],
        ["hotcellanalysis", "trips", "nearestquery", "points"],
        ["hotcellanalysis", "trips", "rangequery", "points"],
        ["hotcellanalysis", "trips", "distancequery", "points", "0,0", "far"],
    ],
)
def test_rejects_invalid_task_list_before_execution(spark, tmp_path, words):
    with pytest.raises(ValueError):
        tasks.run_tasks(spark, str(tmp_path / "out"), words)
    assert not list(tmp_path.iterdir())


def test_strict_analyses_fail_on_malformed_input(spark, inputs, tmp_path):
    _, zones, trips = inputs
    with pytest.raises(Exception, match="malformed rectangle: 1,2"):
        tasks.write_hot_zones(spark, str(tmp_path / "out"), trips, zones, strict=True)
    with pytest.raises(Exception, match="malformed pickup time: never"):
        tasks.write_hot_cells(spark, str(tmp_path / "out"), trips, strict=True)


def test_writes_hot_cells_with_scores(spark, inputs, tmp_path):
    report = tasks.write_hot_cells(
        spark, str(tmp_path / "out"), inputs[2], count=1, with_score=True
    )
    assert read_output_lines(tmp_path / "out") == [f"-7400,4075,5,{report.first().g}"]


def test_cli_runs_job_by_name_with_parameters(spark, odd_dir, tmp_path):
    main(
        [
            "unrated_movies",
            odd_dir,
            "userid=404",
            "--save",
            str(tmp_path / "out"),
            "--format",
            "dump",
        ]
    )
    assert len(read_output_lines(tmp_path / "out")) == len(
        run_reference_sql("FROM movies", odd_dir)
    )


def test_json_parameter_overrides_cube_bounds(spark, odd_dir, capsys):
    main(["cell_moments", odd_dir, 'cube={"z": [1, 10]}'])
    assert str(81 * 41 * 10) in capsys.readouterr().out


@pytest.mark.parametrize("setting", ["user=404", "strict", "strict=False"])
def test_rejects_invalid_job_parameter(odd_dir, setting):
    with pytest.raises(SystemExit):
        main(["load_points", odd_dir, setting])


def test_escapes_quotes_and_backslashes_in_zone_text(spark, inputs, tmp_path):
    (tmp_path / "zone").write_text(' -75,40,-73,41,"a\\b" ')
    tasks.write_hot_zones(
        spark, str(tmp_path / "out"), inputs[2], str(tmp_path / "zone")
    )
    assert read_output_lines(tmp_path / "out") == [r'" -75,40,-73,41,\"a\\b\" ",4']


def test_fragment_tasks_resume_from_persisted_state(dataset, tmp_path):
    def run_and_collect(*args) -> list:
        fragment_tasks.main([dataset.path, *map(str, args)])
        return dataset.read("fragments").select("movieid", "fragment").collect()

    bulk_path = tmp_path / "bulk"
    incremental_path = tmp_path / "week"
    bulk_path.write_text("1::1::5::9\n1::2::7::9\n")
    incremental_path.write_text("1::3::6::9\n1::4::0::9\n")
    fragment_tasks.main([dataset.path, "LOAD", str(bulk_path)])
    range_rows = run_and_collect(
        "partition",
        "range",
        5,
        "insert",
        1,
        5,
        3,
        "insert",
        incremental_path,
        "insert",
        1,
        5,
        3,
        "audit",
    )
    assert_rows_equal(range_rows, [(1, 4), (5, 2), (4, 0), (5, 2)])
    round_robin_rows = run_and_collect(
        "partition", "round_robin", 3, "insert", 1, 6, 3, "audit"
    )
    assert_rows_equal(
        round_robin_rows, [(1, 0), (2, 1), (5, 2), (4, 0), (5, 1), (6, 2)]
    )
    assert dataset.read("base").count() == 6

    with dataset.change() as transaction:
        transaction.replace(
            "fragments", dataset.read("fragments").filter("movieid < 6"), ["fragment"]
        )
    with pytest.raises(SystemExit, match="don't agree"):
        run_and_collect("audit")
    assert_rows_equal(
        run_and_collect("partition", "round_robin", 2, incremental_path),
        [(3, 0), (4, 1)],
    )


@pytest.mark.parametrize(
    "words",
    [
        "drop",
        "load",
        "load a partition hash 5",
        "load a partition range 0",
        "insert 1 2",
        "audit now",
    ],
)
def test_rejects_invalid_fragment_task_list_before_execution(dataset, tmp_path, words):
    with pytest.raises(ValueError):
        fragment_tasks.run_tasks(dataset, words.split())
    assert not list(tmp_path.iterdir())
