"""Test the file-based jobs through the CLI. Malformed input lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from batchmine.cli import QUERIES, main
from batchmine.jobs import classifier
from tests.expected_sql import EXPECTED_SQL
from tests.odd_tables import write_tables
from tests.support import read_output_lines, collect_rows, write_file

TRAINING_LINES = (
    "sport\tball,goal,ball",
    "sport\tgoal,team",
    "tech\tcode,team,code,chip",
)
TEST_LINES = ("sport\tball,goal", "tech\tcode,code,zzz", "sport\tteam")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_word_count(run, tmp_path):
    write_file(
        tmp_path / "in" / "a.txt", "The cat saw all the Cats,", "all cats, and the CAT"
    )
    write_file(tmp_path / "in" / "b.txt", "Él vio 2 niños", "")

    run("word-count --input @in --output @out")
    expected = [
        "2\t1",
        "all\t2",
        "cat\t2",
        "cats\t2",
        "niños\t1",
        "saw\t1",
        "vio\t1",
        "él\t1",
    ]
    assert read_output_lines(tmp_path / "out") == expected

    with pytest.raises(FileExistsError):
        run("word-count --input @in --output @out")
    run(
        "word-count --input @in/a.txt --output @out --overwrite --stop-words ALL cat cats"
    )
    assert read_output_lines(tmp_path / "out") == ["and\t1", "saw\t1", "the\t3"]


@pytest.mark.parametrize("output", ["@in", "@in/sub", "@", "@notes", "@notes/keep.txt"])
def test_overwrite_preserves_input_and_unrelated_files(run, tmp_path, output):
    write_file(tmp_path / "in" / "part-0", "text")
    write_file(tmp_path / "notes" / "keep.txt", "text")
    with pytest.raises((ValueError, FileExistsError)):
        run(f"word-count --input @in --output {output} --overwrite")
    assert (tmp_path / "in" / "part-0").exists() and (
        tmp_path / "notes" / "keep.txt"
    ).exists()


def test_monthly_average(spark, run, tmp_path):
    readings = [
        "2001\t1\t10\t0.9",
        "2001\t1\t20\t0.25",
        "2001\t1\t99\t0.24",
        "2001\t2\t-4\t0.5",
        "2001\t2\t-1\t1.0",
    ]
    write_file(tmp_path / "in.tsv", *readings, "2002\t1\t7\t0.3", "2002\t3\t50\t")

    run("monthly-average --input @in.tsv --output @out --rejects @rejects")
    assert read_output_lines(tmp_path / "out") == [
        "2001\t1\t15.0",
        "2001\t2\t-2.5",
        "2002\t1\t7.0",
    ]

    run(
        "monthly-average --input @in.tsv --output @out --rejects @rejects --minimum-quality 0.95 --overwrite"
    )
    assert read_output_lines(tmp_path / "out") == ["2001\t2\t-1.0"]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("value")
    ) == [("2002\t3\t50\t",)]


@pytest.mark.parametrize("strategy", ["broadcast", "repartition"])
def test_join_books(run, tmp_path, strategy):
    write_file(tmp_path / "authors.tsv", "1\tAnn", "2\tBo", "3\tCy")
    books = [
        "1\t1999\tSalt, Sea",
        '1\t2004\t"Q" Notes',
        "2\t2010\tDust",
        "2\t2010\tDust",
    ]
    write_file(tmp_path / "books.tsv", *books, "9\t2011\tOrphan", "\t2012\tNameless")
    run(
        f"join-books --authors @authors.tsv --books @books.tsv --output @out --strategy {strategy}"
    )
    assert read_output_lines(tmp_path / "out") == [
        'Ann\t"Q" Notes\t2004',
        "Ann\tSalt, Sea\t1999",
        *["Bo\tDust\t2010"] * 2,
    ]


def test_out_degrees_overwrites_output_only_on_success(run, tmp_path):
    write_file(tmp_path / "first.txt", "% comment", "1 2 +1")
    write_file(tmp_path / "second.txt", "1 2 +1", "1 3 -1", "4 1 +1")
    write_file(tmp_path / "damaged.txt", "1 2 +1", "1 2")

    run("out-degrees --input @first.txt --output @out")
    run("out-degrees --input @second.txt --output @out")
    with pytest.raises(PySparkException, match="Malformed edge line"):
        run("out-degrees --input @damaged.txt --output @out")
    assert read_output_lines(tmp_path / "out") == ["(1,0.25)", "(2,0.25)"]


def test_propagate(run, tmp_path):
    write_file(tmp_path / "edges.txt", "1 2", "2 3")
    run(
        "propagate --input @edges.txt --output @out --ratio 1 --probability 0 --rounds 2 --seed 7"
    )
    assert read_output_lines(tmp_path / "out") == ["(1,true)", "(2,true)"]


def test_classifier_stages_run_individually(run, tmp_path, capsys):
    write_file(tmp_path / "train.tab", *TRAINING_LINES)
    write_file(tmp_path / "test.tab", *TEST_LINES)

    run("train --training @train.tab --model @model")
    assert read_output_lines(tmp_path / "model" / "sums") == ["sport\t5", "tech\t4"]
    assert read_output_lines(tmp_path / "model" / "conditionals")[:2] == [
        "sport\tball\t2",
        "sport\tgoal\t2",
    ]

    run("classify --model @model --test @test.tab --result @result")
    label_pairs = [
        line.rsplit("\t", 1)[0] for line in read_output_lines(tmp_path / "result")
    ]
    assert label_pairs == ["sport\tsport", "sport\ttech", "tech\ttech"]

    run("evaluate --result @result")
    assert "66.666" in capsys.readouterr().out


def test_resume_reruns_only_stages_with_changed_arguments_or_inputs(spark, tmp_path):
    training_path = write_file(tmp_path / "train.tab", *TRAINING_LINES)
    test_path = write_file(tmp_path / "test.tab", *TEST_LINES)
    work_dir = tmp_path / "work"

    def list_part_files():
        return [set((work_dir / name).rglob("part-*")) for name in ("model", "result")]

    def resume(*paths, **settings):
        files_before = list_part_files()
        correct = (
            classifier.run_all_stages(
                spark, *paths, str(work_dir), resume=True, **settings
            )
            .first()
            .correct
        )
        return correct, [
            old != new for old, new in zip(files_before, list_part_files())
        ]

    with pytest.raises(PySparkException):
        classifier.run_all_stages(
            spark, training_path, str(tmp_path / "missing"), str(work_dir)
        )
    assert resume(training_path, test_path) == (2, [False, True])
    assert resume(training_path, test_path) == (2, [False, False])
    assert resume(training_path, test_path, smoothing=0.5) == (2, [False, True])
    write_file(tmp_path / "test.tab", *TEST_LINES, "tech\tchip")
    assert resume(training_path, test_path, smoothing=0.5) == (3, [False, True])
    assert resume(test_path, test_path, smoothing=0.5) == (4, [True, True])


def test_collocations(run, tmp_path):
    write_file(tmp_path / "in.txt", "Red wine, red wine", "red", "wine in red ink")
    run("collocations --input @in.txt --output @out --minimum-count 2")
    assert read_output_lines(tmp_path / "out") == [f"red\twine\t2\t{4 / 3}"]


def test_stream(run, table, tmp_path, capsys):
    table("line_text string, batch_no int", [("Stream, stream", 4)]).write.parquet(
        str(tmp_path / "inbox" / "first")
    )
    run("stream word-counts --inbox @inbox --store @store")
    assert "|stream|2|4|" in capsys.readouterr().out.replace(" ", "")


def test_query(spark, run, tmp_path):
    (tmp_path / "tables").mkdir()
    write_tables(tmp_path / "tables", {"signed_edges": [(1, 2, "+1", None, 1)]})
    run("query vertex_count --tables @tables --output @out")
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [(2,)]
    assert set(EXPECTED_SQL) < set(QUERIES.values())
