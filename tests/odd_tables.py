"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from batchmine.sources.tables import SCHEMAS

ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
NAN, INF = float("nan"), float("inf")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
BATCHES = (-3, 0, 70)
# IDs that are sampled under the default seed and sampling ratio.
SAMPLED_IDS = (1468, 3091, 3784)


def write_tables(folder, tables):
    """Write every table in SCHEMAS as Parquet. Tables with no supplied rows are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column.split()[0], ARROW_TYPES[column.split()[1]])
            for column in ddl.split(", ")
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        **_generate_text_tables(rng),
        **_generate_temperature_tables(rng),
        **_generate_catalog_tables(rng),
        **_generate_graph_tables(rng),
        **_generate_labeled_tables(rng),
    }


def _generate_text_tables(rng):
    texts = [
        None,
        "",
        " \t ",
        "The cat saw all the Cats,",
        "The cat saw all the Cats,",
        "it's well-known: snake_case 2x ½ ² Ⅷ",
        "Él vio 2 niños; e\N{COMBINING ACUTE ACCENT}l no\N{NO-BREAK SPACE}vio",
        "ПРИВЕТ привет かな漢字 😀cat😀 𝐀 ｚ",
        "two\nlines\r\nand\rmore\N{LINE SEPARATOR}cat",
        f"{BOM}null NULL NaN",
        "cat " * 5000 + "end",
    ]
    texts += [
        " ".join(
            rng.choices(["the", "a", "b", "c", "dog", "DOG", *map(str, range(15))], k=9)
        )
        for _ in range(30)
    ]
    lines = [
        (index - 5, f"file-{index % 5}", text, rng.choice(BATCHES))
        for index, text in enumerate(texts)
    ]
    return {
        "text_lines": [*lines, (LONG_MAX, "wordless", "...", 0)],
        "stop_words": [
            ("a", "THE"),
            ("a", "the"),
            ("a", " cat"),
            ("a", "a b"),
            ("b", "Dog"),
            ("b", ""),
            ("c", None),
        ],
        "documents": [
            (index - 7, text, rng.choice(["en", "es", "", None]))
            for index, text in enumerate(texts)
        ],
    }


def _generate_temperature_tables(rng):
    lines = [
        f"{BOM}2001\t1\t500\t1",
        None,
        "",
        "year\tmonth\ttemperature\tquality",
        "2001\t1\t10\t0.9",
        "2001\t01\t+20\t0.25",
        "+2001\t1\t99\t0.24",
        "2001\t2\t-4.5\t1\textra\t",
        "2001\t13\t-999\t7",
        "-2147483648\t-0\t1\t1",
        "2147483648\t1\t1\t1",
        "2001\t2\t5.\t1",
        "2001\t2\t.5\t1",
        "2001\t2\t1e3\t1",
        "2001\t2\tNaN\t1",
        "2001\t2\t5,5\t1",
        "2001\t2\t5\t1 ",
        " 2001\t2\t5\t1",
        "2001\t2\t5",
        "٢٠٠١\t2\t5\t1",
        "2001\t2\t5\t1\n",
        "2001\t2\t5\t1\N{NEXT LINE}",
        "2002\t2\t5\t1\t\N{LINE SEPARATOR}",
        "2001\t2\t5\t1\r2001\t2\t5\t1",
    ]
    readings = [
        (
            rng.randrange(150),
            rng.choice([1, 1, 1, 2, 3, LONG_MIN]),
            rng.choice([2019, 2020, 2020, 2021, 2021, -5, 2**31 - 1, None]),
            rng.choice([1, 1, 2, 2, 12, 12, 0, 13, None]),
            rng.choice(
                [
                    *(rng.uniform(-30, 30) for _ in range(9)),
                    0.0,
                    -0.0,
                    5e-324,
                    -999.0,
                    NAN,
                    INF,
                    -INF,
                    None,
                ]
            ),
            rng.choice(
                [0.25, 0.5, 0.75, 0.9, 1.0, 1.5, 0.0, 0.2499, -0.1, NAN, INF, None]
            ),
            rng.choice(
                [
                    datetime(2020, 1, 31, 23, 59, 59, 999999),
                    datetime(2020, 2, 1),
                    datetime(2021, 1, 1),
                ]
            ),
            rng.choice(BATCHES),
        )
        for _ in range(500)
    ]
    received_at = datetime(2020, 5, 1)
    singleton_readings = [
        (900, 8, 2020, 5, 3.0, 1.0, received_at, 0),
        (901, 9, None, None, None, None, received_at, 0),
    ]
    return {
        "reading_lines": [(index, "archive", line) for index, line in enumerate(lines)],
        "readings": readings + readings[:20] + singleton_readings,
    }


def _generate_catalog_tables(rng):
    titles = [
        None,
        "",
        "null",
        " padded ",
        '"open',
        'a "b" c',
        "back\\",
        "#1",
        "a\tb",
        "a\nb",
        "a\rb",
        "\0",
    ]
    titles += [
        "Salt, Sea",
        "The Sea and the Salt",
        "😀 Über",
        f"{BOM}marked",
        "a\N{LINE SEPARATOR}b",
    ]
    ids = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, LONG_MIN, 99, None]
    years = [1999, 1990, 2000, 0, -1, -10, None]
    return {
        "authors": [
            *[(1, f"{BOM}Ann")] * 4,
            (2, "Bo "),
            (2, '"Bo'),
            (3, None),
            (4, "Tab\tName"),
            (5, "𝐀"),
            (5, "ｚ"),
            (6, ""),
            (7, "Di"),
            (LONG_MIN, "Least"),
            (50, "Unpublished"),
            (None, "Nameless"),
        ],
        "books": [
            (
                rng.choice(ids),
                rng.choice(years),
                rng.choice(titles),
                rng.choice(BATCHES),
            )
            for _ in range(200)
        ],
    }


def _generate_graph_tables(rng):
    ids = [*range(-3, 25), LONG_MIN, LONG_MAX, *SAMPLED_IDS]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(130)]
    pairs += [(7, rng.choice([*ids, 200, 201, 202])) for _ in range(50)] + [
        (rng.choice(ids), 12) for _ in range(50)
    ]
    pairs += [(SAMPLED_IDS[0], 300)] * 8 + [
        (vertex, vertex + 1) for vertex in range(300, 306)
    ] * 8
    pairs += [
        (400, 400),
        (500, 501),
        (501, 502),
        (502, 500),
        (502, 503),
        (503, 504),
        (504, 503),
    ] + [(7, 8)] * 2100
    timestamps = [
        None,
        *(datetime(2023, 1, 1) + timedelta(hours=12 * step) for step in range(5)),
    ]
    edges = [
        (
            src,
            dst,
            rng.choice(["+1"] * 12 + ["-1", "1", "", "+1 ", None]),
            rng.choice(timestamps),
            rng.choice(BATCHES),
        )
        for src, dst in pairs
    ]
    lines = [
        f"{BOM}1 2 +1",
        None,
        "",
        "% comment",
        " % indented",
        "%\n1 2 +1",
        "# 1 2",
        "1",
        "1 2",
        "1 2,,\t",
    ]
    lines += ["1 2  x", "1  2 +1", " 1 2 +1", "+7,007,+1,", "1\t2\t+1.0"]
    lines += ["1 2 +1\n", "1 2\N{NEXT LINE}", "1 2 \N{LINE SEPARATOR}"]
    lines += [
        f"{LONG_MIN} {LONG_MAX} 1",
        f"{LONG_MAX + 1} 1 +1",
        "0" * 30 + "5 -0 +1",
        "1.0 2 +1",
        "- 2 +1",
        "١ 2 +1",
    ]
    lines += [
        rng.choice(" \t,").join([str(src), str(dst), sign or ""])
        for src, dst, sign, _, _ in edges[:300]
    ]
    initiators = [
        ("a", 7),
        ("a", 7),
        ("a", 300),
        ("b", 300),
        ("b", 200),
        ("b", LONG_MIN),
        ("c", None),
        ("d", 123456),
    ]
    return {
        "signed_edges": edges,
        "edge_lines": [
            (index - 3, f"edges-{index // 20}", line)
            for index, line in enumerate(lines)
        ],
        "initiators": initiators,
    }


def _generate_labeled_tables(rng):
    labels = [
        "sport",
        "Sport",
        "sport ",
        "",
        "it's {a} `b`.\\",
        f"{BOM}marked",
        "𝐀",
        "ｚ",
    ]
    shared_terms = ["", "the", "The", ' "q', "null", "x\\", "é"]

    def sample_terms(label):
        return rng.choices(
            [*shared_terms, *(f"{label}-{index}" for index in range(6))],
            k=rng.randrange(12),
        )

    documents = []
    for index in range(150):
        label, doc_set = rng.choice(labels), rng.choice(
            ["train"] * 4 + ["test", "test", "new", "other"]
        )
        terms = rng.choice(
            [sample_terms(label)] * 6
            + [None, [None], [None, "a\tb", "a\nb", f"rare-{index}"]]
        )
        documents.append(
            (
                index - 40,
                doc_set,
                rng.choice([label] * 9 + [None]),
                terms,
                rng.choice(BATCHES),
            )
        )
    documents += [
        (1000, "train", "no terms", [], -9),
        (1001, "test", "only in test", ["the"], 0),
        (LONG_MAX, "new", None, ["sport-1", "the"] * 5000, 0),
        (LONG_MIN, "train", "sport", ["the"], 0),
    ]
    lines = [
        f"{label}\t{','.join(sample_terms(label))}"
        for label in [labels[5], *rng.choices(labels, k=60)]
    ]
    edge_case_lines = [
        None,
        "",
        "no tab",
        "a\t",
        "a\t\tb",
        "sport\t,,,",
        "sport\t,a,,b,,\textra",
        "a\tb\nc\td",
        "\t ",
        "bare\t,",
    ]
    lines_with_doc_set = [("train", line) for line in lines[:40] + edge_case_lines] + [
        ("test", line) for line in lines[40:] * 2 + edge_case_lines
    ]
    return {
        "labeled_docs": documents,
        "labeled_lines": [
            (index, *entry) for index, entry in enumerate(lines_with_doc_set)
        ],
    }
