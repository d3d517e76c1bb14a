"""SAS transport files read through the SAS data source.

The test writes a small transport (XPORT v5) file itself: the rows, names and
values are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import struct

from cohortkit.sources.sas import read_sas


def _ibm(x: float | None) -> bytes:
    """IEEE double to 8-byte IBM hexadecimal float; None is SAS missing '.'."""
    if x is None:
        return b"\x2e" + b"\x00" * 7
    if x == 0:
        return b"\x00" * 8
    sign = 0x80 if x < 0 else 0
    x = abs(x)
    exp = 64
    while x >= 1:
        x /= 16.0
        exp += 1
    while x < 1 / 16.0:
        x *= 16.0
        exp -= 1
    mant = int(round(x * (1 << 56)))
    if mant >= 1 << 56:
        mant >>= 4
        exp += 1
    return bytes([sign | exp]) + mant.to_bytes(7, "big")


def _rec(text: str) -> bytes:
    return text.encode("ascii").ljust(80, b" ")


def write_xport(path, dsname: str, columns: list[tuple[str, str, int]], rows: list[tuple]) -> None:
    """Minimal SAS transport v5 writer for tests: (name, 'num'|'char', length)."""
    stamp = "01JAN24:00:00:00"
    out = bytearray()
    out += _rec("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000")
    out += _rec("SAS     SAS     SASLIB  9.4     X64_7PRO" + " " * 24 + stamp)
    out += _rec(stamp)
    out += _rec("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140")
    out += _rec("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000")
    out += _rec("SAS     " + dsname.ljust(8) + "SASDATA 9.4     X64_7PRO" + " " * 24 + stamp)
    out += _rec(stamp + " " * 16 + " " * 40 + "DATA    ")
    out += _rec(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(columns):04d}00000000000000000000")
    names = bytearray()
    pos = 0
    for i, (name, kind, length) in enumerate(columns):
        names += struct.pack(">hhhh", 1 if kind == "num" else 2, 0, length, i + 1)
        names += name.encode("ascii").ljust(8, b" ") + b" " * 40 + b" " * 8
        names += struct.pack(">hhh", 0, 0, 0) + b"\x00\x00" + b" " * 8 + struct.pack(">hh", 0, 0)
        names += struct.pack(">i", pos) + b"\x00" * 52
        pos += length
    out += names + b" " * ((80 - len(names) % 80) % 80)
    out += _rec("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000")
    data = bytearray()
    for row in rows:
        for (name, kind, length), v in zip(columns, row):
            data += _ibm(v) if kind == "num" else (v or "").encode("latin-1").ljust(length, b" ")
    out += data + b" " * ((80 - len(data) % 80) % 80)
    path.write_bytes(bytes(out))


COLUMNS = [("SUBJID", "char", 12), ("SEX", "char", 8), ("RANDDT", "num", 8), ("SCORE", "num", 8)]


def test_reads_every_file_and_value(spark, tmp_path):
    base = dt.date(1960, 1, 1)
    rand = (dt.date(2022, 3, 15) - base).days
    # pandas' transport reader takes any all-blank 8-byte word in the last
    # 80-byte card for padding, so the row with a blank text field comes first.
    write_xport(
        tmp_path / "a.xpt",
        "ROSTER",
        COLUMNS,
        [("K01-0002", "", None, -2.25), ("K01-0001", "Male", float(rand), 3.5), ("K01-0004", "Unknown", float(rand), 1e-3)],
    )
    write_xport(tmp_path / "b.xpt", "ROSTER", COLUMNS, [("K02-0003", "Female", float(rand + 1), 2.0)])
    df = read_sas(spark, str(tmp_path / "*.xpt"), sas_date_columns=("RANDDT",))
    assert df.rdd.getNumPartitions() == 2
    got = sorted(tuple(r) for r in df.select("SUBJID", "SEX", "RANDDT", "SCORE").collect())
    assert got[0][:3] == ("K01-0001", "Male", dt.date(2022, 3, 15)) and math.isclose(got[0][3], 3.5)
    assert got[1][0] == "K01-0002" and got[1][2] is None and math.isclose(got[1][3], -2.25)
    assert got[1][1] in ("", None)
    assert got[2][0] == "K01-0004" and math.isclose(got[2][3], 1e-3)
    assert got[3][:4] == ("K02-0003", "Female", dt.date(2022, 3, 16), 2.0)
