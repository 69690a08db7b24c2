"""Small versions of the standard tables, populated with synthetic edge-case rows."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgrove.sources.tables import SCHEMAS

HOT_USER_ID = 1
HOT_MOVIE_ID = 3
USER_IDS = [-(2**63), -4, 0, *range(2, 14), 2**40, 2**63 - 1]
MOVIE_IDS = [-9, 0, *range(2, 40), 2**53 + 1, 2**53 + 2]
CATEGORIES = [
    "?",
    "?",
    "",
    "news",
    "News",
    "news ",
    "caf\u00e9",
    "cafe\u0301",
    "\uffee",
    "\U0001f600",
    "a=b",
]

RATING_LINES = [
    "",
    " ",
    "\t\t",
    "7\t8",
    "7,8,3,100",
    "user\tmovie\trating\tts",
    "+7\t007\t 3.5 \t+5",
    "-0\t3\t.5e1",
    "7\t3\t5.\t",
    "7\t3\t4\t1.5\textra\tfields",
    "7\t3\t4\t9223372036854775808",
    "7\t3\t-0\t 12",
    " 7\t3\t4\t1",
    "7 \t3\t4\t1",
    "7.0\t3\t4\t1",
    '"7"\t3\t4\t1',
    "\u0667\t3\t4\t1",
    "7\u2028\t3\t4\t1",
    "\ufeff7\t3\t4\t1",
    "9223372036854775807\t-9223372036854775808\t4\t1",
    "9223372036854775808\t3\t4\t1",
    "0" * 40 + "7\t3\t4\t1",
    "7\tx\tNaN",
    *(
        f"7\t3\t{text}\t1"
        for text in (
            "NaN",
            "Infinity",
            "1e999",
            "1e-999",
            "3,5",
            "?",
            "4f",
            "0x10",
            ".",
            "",
        )
    ),
    "7\t3\t4\u00a0\t1",
    "7\t3\t" + "1" * 5000 + "x",
]
MOVIE_LINES = [
    "3|First title|01-Jan-2001",
    '03| "Quoted", spaced |x',
    "4|",
    "4",
    "",
    "5\tTabs",
    "x|No id",
    " 6|Spaced id",
    "7|A|B inside",
    "+8|映画",
    "99999999999999999999|Too large",
]
TEXT_LINES = [
    "",
    "",
    "   ",
    " a  b  ",
    "Go go go,",
    "(a,1) ,) ( ) , ,,",
    "tab\tinside \t no\u00a0break wide\u3000 \u3000",
    "caf\u00e9 cafe\u0301 \U0001f600 \ufeffmark line\u2028break next\u0085line",
    '"quoted" back\\slash \x00 null',
    "ends with a tab\t",
    "long " * 3000,
]
DOCUMENTS = [
    None,
    "",
    "\n",
    "\r\n",
    "\n\n",
    "a\r\nb\rc\n",
    "a\n\r",
    "a\r\r\n",
    " \n  Go ",
    "x\u2028\n",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables as Parquet, empty if omitted. Requires an active SparkSession."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme IDs, malformed text and skew.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    well_formed_lines = [
        "\t".join(map(str, row)) for row in _generate_ratings(rng, 200)
    ]
    labeled = _generate_pages(rng, 150, labeled=True)
    unlabeled = _generate_pages(rng, 60, labeled=False)
    rows_by_table = {
        "ratings": _generate_ratings(rng, 700),
        "rating_lines": [
            (f"r{rng.randrange(3)}", line)
            for line in RATING_LINES * 2 + well_formed_lines
        ],
        "movies": [
            (rng.choice([None, *MOVIE_IDS]), rng.choice([None, "", f' "T{i}" ']))
            for i in range(60)
        ],
        "movie_lines": [(line,) for line in MOVIE_LINES],
        "labeled_pages": labeled,
        "unlabeled_pages": unlabeled,
        "page_lines": _generate_page_lines(rng, "labeled", labeled)
        + _generate_page_lines(rng, "new", unlabeled),
        "text_lines": [(f"t{rng.randrange(2)}", line) for line in TEXT_LINES * 2],
    }
    rows_by_table["rating_lines"].append(("only-bad", "nothing good"))
    tables = {name: _with_line_ids(rng, rows) for name, rows in rows_by_table.items()}
    return tables | {
        "rec_requests": _generate_requests(rng),
        "user_factors": _generate_factors(
            rng, [HOT_USER_ID, 77, *USER_IDS[::2], *USER_IDS[1:8:2]]
        ),
        "movie_factors": _generate_factors(
            rng, [500, *(movie_id for movie_id in MOVIE_IDS if movie_id % 7 != 1)]
        ),
        "tree_nodes": _generate_tree_nodes(rng),
        "documents": list(enumerate(DOCUMENTS * 2)),
    }


def _with_line_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend non-contiguous line IDs and return the rows in random order.

    IDs range from negative values to values too large for a double to represent exactly.
    """
    large_id_start = len(rows) * 3 // 4
    rows = [
        (3 * i - 20 if i < large_id_start else 2**62 + i, *row)
        for i, row in enumerate(rows)
    ]
    return rng.sample(rows, len(rows))


def _generate_ratings(rng: random.Random, n: int) -> list[tuple]:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    timestamps = [1_704_067_199 + 40_000 * step for step in range(0, 150, 10)]
    return [
        (
            sample_value(
                [HOT_USER_ID] * (len(USER_IDS) // 2) + USER_IDS, [None, 900 + i % 9]
            ),
            sample_value(
                [HOT_MOVIE_ID] * (len(MOVIE_IDS) // 2) + MOVIE_IDS, [None, 900 + i % 9]
            ),
            sample_value(
                [1.0, 2.0, 3.0, 3.5, 4.0, 5.0],
                [None, math.nan, math.inf, -math.inf, -1.0, 10.0, 0.1],
            ),
            sample_value(
                timestamps,
                [None, -1, 0, 253_402_300_799, 253_402_300_800, 2**63 - 1, -(2**63)],
            ),
        )
        for i in range(n)
    ]


def _generate_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    def generate_vector() -> list[float]:
        return [rng.randint(-300, 300) / 256 for _ in range(10)]

    tied_vectors = [generate_vector()] * 2 + [[0.0] * 10]
    return [(id_, rng.choice(tied_vectors + [generate_vector()] * 4)) for id_ in ids]


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            5 * i,
            datetime(2024, 7, 1) + timedelta(days=rng.randrange(400)),
            rng.choice(["1", "1", "1", "2", "2", "3", "1 ", "", None]),
            rng.choice([HOT_USER_ID] * 8 + [None, 12345, *USER_IDS]),
            rng.choice([HOT_MOVIE_ID] * 8 + [None, 12345, *MOVIE_IDS]),
        )
        for i in range(60)
    ]
    return requests + requests[:20]


def _generate_pages(rng: random.Random, n: int, labeled: bool) -> list[tuple]:
    def maybe_quote(text: str | None) -> str | None:
        return text and rng.choice([text, f'"{text}"', f'"{text[:1]}""{text[1:]}"'])

    pages = []
    for i in range(n):
        raw_values = ["0", "1", "2", "?", " 1.5 ", "-.5", "1e1"]
        features = [rng.choice(raw_values) for _ in range(21)] + ["7"]
        label = str(int(features[0] in ("2", "1e1", " 1.5 ")) ^ (rng.random() < 0.1))
        if i % 9 == 0:
            features[i % 22] = rng.choice(
                [None, "", "n/a", "0,25", "1e999", " ?", "NaN", "1\t2"]
            )
        category = rng.choice(
            [*CATEGORIES, None] + ([] if labeled else ["unseen", "only bad"])
        )
        if i % 25 == 1:
            category = "only bad"
            label = rng.choice([None, "2", "1.0", " 1", ""])
        url = None if i % 13 == 0 else f"http://site.example/{i // 2}"
        fields = [url, str(i), '{"text": "', category, *features] + [label] * labeled
        pages.append(tuple(map(maybe_quote, fields)))
    return pages + pages[:5]


def _generate_page_lines(
    rng: random.Random, file_prefix: str, pages: list[tuple]
) -> list[tuple]:
    """Generate interleaved lines from several files, including one header-only file.

    A file's header line may itself be a valid page record.
    """
    lines = ["\t".join(field or "" for field in page) for page in pages]
    lines += [
        "",
        "cut\tshort",
        lines[2] + "\t",
        lines[2].rpartition("\t")[0],
        "url\tcategory\tlabel",
    ]
    return [
        (f"{file_prefix}-header", "url"),
        *((f"{file_prefix}-{rng.randrange(3)}", line) for line in lines[2:]),
    ]


def _generate_tree_nodes(rng: random.Random) -> list[tuple]:
    def build_subtree(node_id: int, depth: int) -> list[tuple]:
        prediction = rng.randrange(2), rng.choice([0.0, 0.25, 0.5, 0.9, 1.0])
        if depth == 0:
            return [(node_id, True, "", 0.0, *prediction)]
        feature = rng.choice(
            [f"f{rng.randrange(22)}", f"category={rng.choice(CATEGORIES)}"]
        )
        node = (
            node_id,
            False,
            feature,
            rng.choice([-0.5, 0.0, 0.0, 0.5, 1.0, 1.5]),
            *prediction,
        )
        return [
            node,
            *build_subtree(2 * node_id, depth - 1),
            *build_subtree(2 * node_id + 1, rng.randrange(depth)),
        ]

    max_depth_tree = [(2**31 - 1, True, "", 0.0, 1, 1.0)]
    for level in range(1, 31):
        max_depth_tree += [
            (2**level - 1, False, "f21", 6.0, 0, 0.5),
            (2 ** (level + 1) - 2, True, "", 0.0, 0, 0.0),
        ]
    wide_tree = build_subtree(1, 6)
    trees = {
        -1: build_subtree(1, 0),
        2: wide_tree,
        3: max_depth_tree,
        5: build_subtree(1, 2),
        2**40: wide_tree,
    }
    return [(tree_id, *node) for tree_id, nodes in trees.items() for node in nodes]
