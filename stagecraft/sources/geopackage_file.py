"""Feature rows of a whole GeoPackage file held in memory.

A GeoPackage is an SQLite file: fixed-size pages, of which the table trees
matter here.  The first page lists the tables; two of them, named by the
GeoPackage standard, tell the feature table and its geometry column.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

MAGIC = b"SQLite format 3\0"
LEAF, INNER = 13, 5
# Big-endian widths of the integer types 1 to 6 of a stored value.
INTEGER_BYTES = {1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 6: 8}
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}
_COLUMN = re.compile(r'\s*(?:"((?:[^"]|"")*)"|`([^`]*)`|\[([^\]]*)\]|(\w+))')
_CONSTRAINTS = {"CONSTRAINT", "PRIMARY", "UNIQUE", "CHECK", "FOREIGN"}


def _number(data: bytes, at: int) -> tuple[int, int]:
    """A number of 1 to 9 bytes, and where it ends."""
    value = 0
    for i in range(8):
        value = value << 7 | data[at + i] & 127
        if data[at + i] < 128:
            return value, at + i + 1
    return value << 8 | data[at + 8], at + 9


def _values(record: bytes, encoding: str) -> list:
    end, at = _number(record, 0)
    kinds = []
    while at < end:
        kind, at = _number(record, at)
        kinds.append(kind)
    out, at = [], end
    for kind in kinds:
        size = INTEGER_BYTES.get(kind, 8 if kind == 7 else max(0, (kind - 12) // 2))
        data = record[at:at + size]
        if len(data) < size:
            raise ValueError("a value is cut off")
        at += size
        if kind == 0:
            out.append(None)
        elif kind < 7:
            out.append(int.from_bytes(data, "big", signed=True))
        elif kind == 7:
            out.append(struct.unpack(">d", data)[0])
        elif kind < 10:
            out.append(kind - 8)
        else:
            out.append(data.decode(encoding) if kind % 2 else data)
    return out


class Tables:
    """The tables of an SQLite file; ``ValueError`` if it is none or cut off."""

    def __init__(self, body: bytes):
        if not body.startswith(MAGIC) or len(body) < 100:
            raise ValueError("not a GeoPackage")
        self.body = body
        size = int.from_bytes(body[16:18], "big")
        self.page_size = 65536 if size == 1 else size
        self.usable = self.page_size - body[20]
        if len(body) < self.page_size * int.from_bytes(body[28:32], "big"):
            raise ValueError("the file is cut off")
        self.encoding = {2: "utf-16-le", 3: "utf-16-be"}.get(int.from_bytes(body[56:60], "big"), "utf-8")
        self.listed = {row[1]: (row[3], row[4]) for _, row in self._rows(1) if row[0] == "table"}

    def _rows(self, first_page: int) -> Iterator[tuple[int, list]]:
        waiting = [first_page]
        while waiting:
            number = waiting.pop()
            start = (number - 1) * self.page_size
            page = self.body[start:start + self.page_size]
            head = 100 if number == 1 else 0
            kind, cells = page[head], int.from_bytes(page[head + 3:head + 5], "big")
            places = struct.unpack_from(f">{cells}H", page, head + (12 if kind == INNER else 8))
            if kind == INNER:
                children = [int.from_bytes(page[p:p + 4], "big") for p in places]
                waiting += [int.from_bytes(page[head + 8:head + 12], "big"), *reversed(children)]
            elif kind == LEAF:
                for place in places:
                    size, at = _number(page, place)
                    row_id, at = _number(page, at)
                    yield row_id, _values(self._record(page, at, size), self.encoding)
            else:
                raise ValueError("not a table page")

    def _record(self, page: bytes, at: int, size: int) -> bytes:
        """A row's bytes; what a page has no room for goes on in a chain of others."""
        most, least = self.usable - 35, (self.usable - 12) * 32 // 255 - 23
        if size <= most:
            return page[at:at + size]
        here = least + (size - least) % (self.usable - 4)
        here = here if here <= most else least
        parts, left = [page[at:at + here]], size - here
        following = int.from_bytes(page[at + here:at + here + 4], "big")
        while left > 0:
            if not following:
                raise ValueError("a row is cut off")
            start = (following - 1) * self.page_size
            following = int.from_bytes(self.body[start:start + 4], "big")
            parts.append(self.body[start + 4:start + 4 + min(left, self.usable - 4)])
            left -= self.usable - 4
        return b"".join(parts)

    def read(self, table: str) -> Iterator[dict]:
        """Rows as dicts; a column that SQLite keeps as the row's number has that number."""
        first_page, sql = self.listed[table]
        inside = re.sub(r"\([^()]*\)", "", sql[sql.index("(") + 1:sql.rindex(")")])
        columns, numbered = [], None
        for part in inside.split(","):
            found = _COLUMN.match(part)
            if found and (found[4] or "").upper() not in _CONSTRAINTS:
                if re.search(r"\binteger\s+primary\s+key\b", part, re.I):
                    numbered = len(columns)
                columns.append(next(g for g in found.groups() if g is not None).replace('""', '"'))
        for row_id, values in self._rows(first_page):
            if numbered is not None:
                values[numbered] = row_id
            yield dict(zip(columns, values + [None] * (len(columns) - len(values))))


def read_blob(blob: bytes) -> tuple[int, bytes]:
    """SRID and WKB of a feature's geometry value; ``ValueError`` if its header is broken."""
    if blob[:2] != b"GP" or len(blob) < 8 or blob[3] >> 1 & 7 not in ENVELOPE_BYTES:
        raise ValueError("not a GeoPackage geometry")
    return (int.from_bytes(blob[4:8], "little" if blob[3] & 1 else "big", signed=True),
            blob[8 + ENVELOPE_BYTES[blob[3] >> 1 & 7]:])


def feature_rows(body: bytes) -> Iterator[tuple[bytes | None, int | None, dict]]:
    """(WKB, SRID, attributes) of every feature of every feature table."""
    tables = Tables(body)
    for described in list(tables.read("gpkg_geometry_columns")):
        for row in tables.read(described["table_name"]):
            blob = row.pop(described["column_name"], None)
            if blob is None:
                yield None, described["srs_id"], row
                continue
            srid, shape = read_blob(blob)
            yield shape, srid, row
