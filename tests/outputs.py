"""Helpers for reading job reports without Spark, as a downstream consumer would."""

from pathlib import Path

import pandas as pd


def list_part_files(folder, name):
    assert folder.has(name)
    return [
        path
        for path in sorted(Path(folder.path(name)).glob("part-*"))
        if path.stat().st_size
    ]


def read_lines(folder, name):
    return [
        line
        for path in list_part_files(folder, name)
        for line in path.read_text().splitlines()
    ]


def read_metrics(folder, name):
    return dict(line.rsplit(": ", 1) for line in read_lines(folder, name))


def read_csv_report(folder, name):
    return pd.concat(map(pd.read_csv, list_part_files(folder, name)), ignore_index=True)
