"""A hand-built batch whose reconciliation was worked out by hand.

All people, numbers and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

NS = "urn:x-registry:insured-employees:1.0"
BATCH, EMPLOYER, BOOK, XML = 70, 1, 80, 81
WHEN = dt.datetime(2025, 3, 5, 6, 9, tzinfo=dt.timezone.utc)

# src_row, os_cislo, rod_cislo, jmeno, prijmeni, poc_cisel, name_1, celk_odv
ROSTER = [
    (2, "1", "8001010001", "Jan", "Novák", 1.0, "1", 100.0),
    (3, "1", "8001010001", "Honza", "Novák", 1.0, "1", 100.0),
    (4, "2", "101010002", "ŠÁRKA", "DVOŘÁKOVÁ-MALÁ", 1.0, "1", 100.0),
    (5, "3", "8001010003", "Eva", "Černá", 1.0, "6", 50.0),
    (6, "4", "8001010004", "Petr", "Svoboda", 1.0, "1", None),
    (7, "5", "8001010005", "Adam", "Král", 0.0, "1", 100.0),
    (8, "6", "8001010006", "Iva", "Malá", 1.0, "6", 0.0),
    (9, "7", "8001010007", "Ota", "Malý", 1.0, "6", None),
    (10, "8", "8001010008", "Ida", "Nová", 1.0, None, 100.0),
    (11, "9", "8001010009", "Ivo", "Nový", 1.0, "", 100.0),
    (12, "10", "8001010010", "Ema", "Tichá", None, "1", 100.0),
    (13, "11", "8001010011", None, "Veselý", 1.0, "1", 100.0),
    (14, None, "8001010012", "Zdeněk", "Horák", 1.0, "1", 100.0),
    (15, None, "8001010013", "Karel", "Horák", 1.0, "1", 100.0),
    (16, "12", "800101/0014", "Olga", "Pokorná", 1.0, "1", 100.0),
]

# cisloPojistence, jmeno, prijmeni; "" = element absent, None = element present but empty
REGISTRY = [
    ("8001010001", "JAN", "NOVAK"), ("101010002", "Sarka", "Dvorakova_Mala"),
    ("8001010003", "Eva", "Bílá"), ("8001010005", "Adam", "Král"),
    ("8001010011", None, "Smutný"), ("8001010012", "Zdeněk", "Horák"),
    ("8001010012", "Zdeněk", "Hora"), ("8001010014", "Olga", "Pokorná"),
    ("", "Bez", "Čísla"), ("80010100150", "", "Dlouhý"),
]

EXPECTED_COMPARISON = [
    ("8001010011", "", "8001010011", "", "PRAVDA", "match"),
    ("8001010003", "Eva Cerna", "8001010003", "Eva Bila", "NEPRAVDA", "name_mismatch"),
    ("8001010001", "Jan Novak", "8001010001", "Jan Novak", "PRAVDA", "match"),
    ("00101/0014", "Olga Pokorna", None, "", "NEPRAVDA", "left_only"),
    ("8001010004", "Petr Svoboda", None, "", "NEPRAVDA", "left_only"),
    ("8001010012", "Zdenek Horak", "8001010012", "Zdenek Hora", "NEPRAVDA", "name_mismatch"),
    ("8001010012", "Zdenek Horak", "8001010012", "Zdenek Horak", "PRAVDA", "match"),
    ("0101010002", "Sarka Dvorakova Mala", "0101010002", "Sarka Dvorakova Mala", "PRAVDA", "match"),
]

EXPECTED_EXTRAS = [("80010100150", "Dlouhy"), ("8001010005", "Adam Kral"),
                   ("0000000000", "Bez Cisla"), ("8001010014", "Olga Pokorna")]


def _element(tag, value):
    if value == "":
        return ""
    if value is None:
        return f"<{tag}/>"
    return f"<{tag}>{value}</{tag}>"


def registry_body() -> bytes:
    recs = "".join(
        "<zamestnanec>" + _element("cisloPojistence", k) + _element("jmeno", j)
        + _element("prijmeni", p) + "</zamestnanec>" for k, j, p in REGISTRY)
    return (f'<?xml version="1.0" encoding="UTF-8"?><export xmlns="{NS}">{recs}</export>').encode()


def write_tables(folder: str, roster=ROSTER) -> str:
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    tables = {
        "employers": pa.table({"employer_id": [EMPLOYER], "ico": ["01234567"], "name": ["Firma"],
                               "region": ["PHA"], "created_at": pa.array([WHEN], ts)}),
        "intake_files": pa.table({
            "file_id": [BOOK, XML], "batch_id": [BATCH, BATCH], "employer_id": [EMPLOYER] * 2,
            "folder": ["in/70/"] * 2, "file_name": ["lide.xlsx", "registr.XML"],
            "size_bytes": [1000, len(registry_body())],
            "modified_at": pa.array([WHEN, WHEN], ts)}),
        "roster_rows": pa.table({
            "row_id": [1000 + r[0] for r in roster], "batch_id": [BATCH] * len(roster),
            "employer_id": [EMPLOYER] * len(roster), "file_id": [BOOK] * len(roster),
            "src_row": [r[0] for r in roster], "loaded_at": pa.array([WHEN] * len(roster), ts),
            "os_cislo": [r[1] for r in roster], "rod_cislo": [r[2] for r in roster],
            "jmeno": [r[3] for r in roster], "prijmeni": [r[4] for r in roster],
            "poc_cisel": pa.array([r[5] for r in roster], pa.float64()),
            "name_1": [r[6] for r in roster],
            "celk_odv": pa.array([r[7] for r in roster], pa.float64()),
            "stredisko": [None] * len(roster), "uvazek": pa.array([None] * len(roster), pa.float64()),
            "nastup": [None] * len(roster)}),
        "registry_docs": pa.table({"file_id": [XML], "batch_id": [BATCH], "employer_id": [EMPLOYER],
                                   "received_at": pa.array([WHEN], ts),
                                   "body": pa.array([registry_body()], pa.binary())}),
        "run_log": pa.table({"entry_id": [1, 2, 3], "employer_id": [EMPLOYER] * 3,
                             "day_label": ["5.3.2025"] * 3, "entry_name": ["1", "3", "tmp"],
                             "created_at": pa.array([WHEN] * 3, ts)}),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
