"""Small test tables with edge-case rows and skewed keys. All rows added here are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from newsloom.sources.tables import SCHEMAS, table_path

LARGE_ID = 2**40

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "null",
    "N/A",
    '"quoted, with comma" and ""twice"" here too',
    'back\\slash \\" and a trailing one \\',
    "line\nfeed return\rboth\r\nways tab\tdone\r",
    "article_id,link,headline,category,short_description,authors,date",
    "no\N{NO-BREAK SPACE}break wide\N{IDEOGRAPHIC SPACE}space zero\N{ZERO WIDTH SPACE}width next\x85line",
    "\N{KELVIN SIGN}elvin \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul caf\xe9 \N{ROCKET} launch",
    "alpha<br>beta <a\nhref>gamma awwwx see http://t.example/x now www",
    "Cannot gimme gonna gotta lemme wanna wannabe can-not don't",
    "#hash start\x00nul wolves wolf boxes box ladies lady women woman glass cactus",
    "tech market health " * 700,
]

# Synthetic feed files keyed by file name, deliberately malformed or with unexpected field types.
EDGE_CASE_FILES = {
    "typed.json": [
        '{"link": "t1", "headline": 7, "short_description": "7 wonders of old", "authors": ["a"]}',
        '{"link": "t2", "headline": "true", "category": true, "date": "2024-02-30"}',
        '{"link": "t3", "headline": 1, "headline": "last wins", "authors": "x", "authors": {"a": 1}}',
        ' {"link": "t4", "Headline": "other case", "date": "2024-1-5", "extra": {"link": "no"}}\t\r',
        '{"link": "t5", "headline": "{\\"a\\": 1}", "date": "2024-03-01", "category": null}',
        "{}",
    ],
    "damaged.json": [
        '{"link": "d1", "short_description": "three whole words"}',
        '{"link": "d2"},',
        '{"link": "d3"} {"link": "d4"}',
        '{"link": "d5"}, {"_seal": "1"}] junk',
        "{'link': 'd6'}",
        '{"link": "d7", "headline": "cut o',
        "null",
        '[{"link": "d8"}]',
    ],
    "blank lines+%20=1.json": ["", '{"link": "b1"}', " \t", '{"link": "b1"}'],
    "007": [
        '[{"link": "a1"}, 5, null, [{"link": "inner"}], "a, ]string", {"link": "a2"}]'
    ],
    "hanging.json": [
        "",
        " [{",
        '"headline": "}, {\\""',
        "}, {",
        '"link": "h2"}',
        ",{}",
        "] ",
        "",
    ],
    "": ['\N{BYTE ORDER MARK}{"link": "marked"}', '{"link":\n"two lines"}'],
    "caf\xe9/\N{ROCKET}:*?%25.json": ['{"link": "odd name"}'],
    "empty_array.json": ["[", "]"],
    "last_comma.json": ["[", '{"link": "c1"},', '{"link": "c2"}', ",", "]"],
    "no_comma.json": ["[", '{"link": "n1"}', '{"link": "n2"}', "]"],
    "two_arrays.json": ['[{"link": "w1"}],', '[{"link": "w2"}]'],
    "unbalanced.json": ["[", '{"link": "u1",', '{"link": "u2"}', "]"],
    "split_string.json": ['[{"link": "s', '1"}]'],
    "split_number.json": ['[{"link": "m1"}, 1', "2]"],
}

# Synthetic chat replies.
EDGE_CASE_REPLIES = [
    None,
    "[NEWS_RECOMMENDATIONS]",
    "Here [NEWS_RECOMMENDATIONS]\N{NO-BREAK SPACE}health\n, Health,,health [NEWS_RECOMMENDATIONS]sports",
    "[news_recommendations]science",
    "Try these. [NEWS_RECOMMENDATIONS]science, business.",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, adding edge-case rows and a hot key that holds about a third of each table."""
    generators = {
        "articles": _generate_articles,
        "article_vectors": _vectors,
        "feed_lines": _generate_feed_lines,
        "ratings": _generate_ratings,
        "readers": _generate_readers,
        "chat_messages": _generate_messages,
        "pages": _generate_pages,
    }
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        extra_rows = (
            list(generators[name](table.to_pylist())) if name in generators else []
        )
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        shuffled = table.take(np.random.default_rng(1).permutation(table.num_rows))
        pq.write_table(shuffled, table_path(target_dir, name))


def write_truncated_tables(source_dir: str, target_dir: Path, n_rows: int) -> None:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        pq.write_table(table.slice(0, n_rows), table_path(target_dir, name))


def _generate_articles(rows):
    template = next(row for row in rows if all(row.values()))
    for i in range(220):
        yield {**template, "article_id": 1000 + i, "authors": [None, ""][i % 2]}
    for i, text in enumerate(EDGE_CASE_TEXTS):
        yield {
            **template,
            "article_id": -i,
            "category": "",
            "short_description": text,
            "date": None,
        }
        overrides = {
            "headline": text,
            "link": text,
            "category": 'it\'s \\ "odd"',
            "date": date(1999, 1, 1),
        }
        yield {**template, "article_id": LARGE_ID + i, **overrides}


def _vectors(rows):
    rng, axes = np.random.default_rng(2), np.eye(100)
    duplicates = [axes[0]] * 120
    dense_cluster = list(axes[1] + rng.integers(-4, 5, (100, 100)) / 256)
    chain = [axes[2] + axes[3] * step / 16 for step in range(60)]
    # Two dense clusters, with a border point exactly 0.5 from the nearest core point of each.
    bridged_clusters = [
        axes[4] + axes[5] * offset
        for offset in [-0.75] * 9 + [-0.5, 0, 0.5] + [0.75] * 9
    ]
    valid = [
        *duplicates,
        *dense_cluster,
        *chain,
        *bridged_clusters,
        np.zeros(100),
        -np.zeros(100),
    ]
    invalid = [
        None,
        [],
        [1.0] * 99,
        [1.0] * 101,
        *([bad] + [0.0] * 99 for bad in (None, np.nan, -np.inf)),
    ]
    for i, vector in enumerate(valid):
        yield {"article_id": 1000 + i, "features": vector.tolist()}
    for i, vector in enumerate(invalid):
        yield {"article_id": -i, "features": vector}
    for i in range(8):
        yield {"article_id": LARGE_ID + i, "features": rows[i]["features"]}


def _generate_feed_lines(rows):
    record = json.dumps(
        {"link": "hot", "category": "HOT", "short_description": "same words again"}
    )
    files = {
        **EDGE_CASE_FILES,
        "long_array.json": ["[", *[record + ","] * 90, record, "]"],
    }
    for file_index, (name, lines) in enumerate(files.items()):
        for i, line in enumerate(lines):
            yield {
                "line_id": 1000 + file_index + i * len(files),
                "file_name": name,
                "line": line,
            }


def _generate_ratings(rows):
    for i in range(1500):
        yield {
            "rating_id": 10_000 + i,
            "user_id": 7,
            "article_id": i % 300 + 1,
            "rating": i % 3 + 3,
        }
        yield {
            "rating_id": -i,
            "user_id": LARGE_ID + i % 20,
            "article_id": LARGE_ID,
            "rating": i % 7,
        }


def _generate_readers(rows):
    for i in range(25):
        yield {
            "user_id": LARGE_ID + i,
            "preferred_categories": ["", None, "", "SCREEN"],
        }


def _generate_messages(rows):
    for i in range(100):
        turn = 2 * i - 20
        sent_at = datetime(2024, 6, 1) + timedelta(minutes=i)
        common_fields = {"conv_id": LARGE_ID, "user_id": 7, "sent_at": sent_at}
        content = [
            None,
            "He said Start",
            "BIOLOGY?",
            EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        ][i % 4]
        user_message = {
            **common_fields,
            "turn": turn,
            "role": "user",
            "content": content,
            "logged_at": sent_at,
        }
        yield from [user_message] * (1 + i % 2)
        yield {
            **common_fields,
            "turn": turn + 1,
            "role": "assistant" if i % 11 else "tool",
            "content": EDGE_CASE_REPLIES[i % len(EDGE_CASE_REPLIES)],
            "reply_to": turn - 2 * (i % 3 == 0),
            "http_status": 200 if i % 7 else 500,
            "logged_at": sent_at + timedelta(days=150 * (i % 3 - 1)),
        }


def _generate_pages(rows):
    for i, text in enumerate(EDGE_CASE_TEXTS):
        yield {"page_id": 1000 + i, "html": text}
