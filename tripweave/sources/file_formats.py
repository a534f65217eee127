"""Parse the bytes of an XLSX or CSV file into rows of strings inside an executor task.

Spark has no workbook reader, and no CSV reader that preserves record numbers across files with different column
orders. Type casting and all later steps happen in Spark. This module is pickled by value for the executors,
so it must not import anything from this package.
"""

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from functools import cache
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

ROWS_PER_BATCH = 10_000
PARSE_CHUNK_BYTES = 4096
ROW_NUMBER_PATTERN = re.compile(r"[0-9]{1,7}")

# Exceptions the standard library raises for a truncated or corrupt workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    expat.ExpatError,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# XML can't hold control characters, so workbooks escape them, e.g. a carriage return as _x000D_.
ESCAPED_CHARACTERS_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

NumberedRow = tuple[int, dict[int, str]]


class Workbook:
    """Streaming reader for the sheets of an Office Open XML workbook (ECMA-376)."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = self._relations("")["officeDocument"]
        relations = self._relations(main_part)
        root = ElementTree.fromstring(self._archive.read(main_part))
        self._namespace = root.tag.removesuffix("workbook")
        self._strings_part = relations.get("sharedStrings")
        self._strings: list[str] = []
        self._unread_strings = map(
            self._text,
            self._children(self._strings_part, "*") if self._strings_part else (),
        )
        self._column = cache(_column_number)
        self.sheets = {
            sheet.get("name"): relations[value]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }

    def verify(self, sheets: Iterable[str]) -> None:
        """Raise if an XML part required by these sheets is truncated or corrupt. Much faster than reading them."""
        for part in filter(None, [self._strings_part, *map(self.sheets.get, sheets)]):
            parser = expat.ParserCreate(namespace_separator=" ")
            with self._archive.open(part) as stream:
                while chunk := stream.read(1 << 20):
                    parser.Parse(chunk)
            parser.Parse(b"", True)

    def rows(self, sheet: str) -> Iterator[NumberedRow]:
        """Yield each stored row's number and its non-empty cells, keyed by column number.

        A row or cell without an address is placed directly after the previous one.
        """
        row_number, value_tag = 0, self._namespace + "v"
        for row in self._children(self.sheets[sheet], "*/{*}sheetData"):
            address = row.get("r", "")
            row_number = (
                int(address)
                if ROW_NUMBER_PATTERN.fullmatch(address)
                else row_number + 1
            )
            cells, column = {}, 0
            for cell in row:
                column = (
                    self._column(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                kind = cell.get("t", "n")
                text = cell.findtext(value_tag, "")
                # Fast path: most cells are integers, whose stored text needs no conversion.
                if (kind == "n" and text.isdecimal() and text[0] != "0") or (
                    text := self._cell(cell, kind, text)
                ):
                    cells[column] = text
            yield row_number, cells

    def _relations(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for relation in ElementTree.fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, relation.attrib["Target"])
            ).lstrip("/")
            targets[relation.attrib["Id"]] = targets[
                posixpath.basename(relation.attrib["Type"])
            ] = target
        return targets

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Parse a part incrementally, yielding each child of `parent_path` once it is complete."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        parent = None
        with self._archive.open(part) as stream:
            while chunk := stream.read(PARSE_CHUNK_BYTES):
                parser.feed(chunk)
                parent = document.find(parent_path) if parent is None else parent
                if parent is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_path}/*")

    def _text(self, string: ElementTree.Element) -> str:
        """Extract the text of a plain or rich text string, excluding phonetic guides."""
        runs = [string, *string.findall(self._namespace + "r")]
        return _unescape(
            "".join(run.findtext(self._namespace + "t", "") for run in runs)
        )

    def _cell(self, cell: ElementTree.Element, kind: str, value: str) -> str | None:
        if kind == "inlineStr":
            return "".join(map(self._text, cell.findall(self._namespace + "is")))
        if not value or kind == "e":
            return None
        try:
            if kind == "n":
                return _format_decimal(value)
            if kind == "s":
                return self._shared_string(int(value))
        except (ValueError, IndexError):
            return None
        return (
            {"0": "FALSE", "1": "TRUE"}.get(value) if kind == "b" else _unescape(value)
        )

    def _shared_string(self, index: int) -> str:
        if index >= len(self._strings):
            self._strings.extend(
                islice(self._unread_strings, index + 1 - len(self._strings))
            )
        return self._strings[index]


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for A, 27 for AA, and 0 for an empty string."""
    return sum(
        26**power * (ord(letter) - ord("A") + 1)
        for power, letter in enumerate(reversed(letters))
    )


def _unescape(text: str) -> str:
    def decode_match(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return ESCAPED_CHARACTERS_PATTERN.sub(decode_match, text) if "_x" in text else text


def _format_decimal(raw_value: str) -> str:
    """Format a stored number in plain decimal notation, omitting the fractional part for integers."""
    number = float(raw_value)
    shortest = str(int(number)) if number.is_integer() else repr(number)
    return format(Decimal(shortest), "f") if "e" in shortest else shortest


def _iter_csv_records(content: bytes) -> Iterator[tuple[list[str], int]]:
    """Yield each record of a Latin-1 CSV file with its end offset, skipping blank lines."""
    end_offset = 0

    def iter_lines() -> Iterator[str]:
        nonlocal end_offset
        for line in io.TextIOWrapper(
            io.BytesIO(content), encoding="latin-1", newline=""
        ):
            end_offset += len(line)
            yield line

    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    return ((record, end_offset) for record in csv.reader(iter_lines()) if record)


def _iter_csv_rows(content: bytes) -> Iterator[NumberedRow]:
    """Yield numbered CSV rows, with the header as row 0."""
    return enumerate(
        dict(enumerate(record)) for record, _ in _iter_csv_records(content)
    )


def _read_header(rows: Iterator[NumberedRow], header_row: int) -> dict[str, int]:
    """Advance to the header row and map each name to its column, keeping the first of any duplicate names."""
    row_number, cells = next((row for row in rows if row[0] >= header_row), (None, {}))
    columns: dict[str, int] = {}
    if row_number == header_row:
        for column, name in cells.items():
            columns.setdefault(name, column)
    return columns


def read_sheet_headers(
    content: bytes, sheets: Sequence[str | None], header_row: int
) -> list[list[str] | None] | None:
    """Return each sheet's header (None for a missing sheet), or None if the file is unreadable."""
    if sheets[0] is None:
        return [list(_read_header(_iter_csv_rows(content), 0))]
    try:
        book = Workbook(content)
        book.verify(sheets)
        return [
            (
                list(_read_header(book.rows(sheet), header_row))
                if sheet in book.sheets
                else None
            )
            for sheet in sheets
        ]
    except CORRUPT_FILE_ERRORS:
        return None


def _files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield files one at a time, so that only one file's content is duplicated in memory."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _iter_records(
    file: dict, datasets: Mapping[str, list], header_row: int, names: Sequence[str]
) -> Iterator[tuple]:
    """Yield the records of every dataset in a file. Columns in `names` that a dataset doesn't use are None."""
    content = file["file_bytes"]
    records_before = file["records_before"]
    book = None
    for table, sheet, used_names in datasets[file["file_name"]]:
        book = book or sheet and Workbook(content)
        rows = book.rows(sheet) if sheet else _iter_csv_rows(content)
        header = _read_header(rows, header_row if sheet else 0)
        columns = [header[name] if name in used_names else None for name in names]
        metadata = table, file["file_path"], file["file_number"]
        for row_number, cells in rows:
            yield *metadata, records_before + row_number, *[
                cells.get(column) or None for column in columns
            ]


def csv_header(content: bytes) -> bytes:
    """Return the bytes of a CSV file up to the end of its first record."""
    return content[
        : next((end_offset for _, end_offset in _iter_csv_records(content)), 0)
    ]


def scan_csv_lines(lines: bytes) -> tuple[int, bool]:
    """Return the number of records ending in these complete CSV lines, and whether the lines end inside quotes."""
    # The appended sentinel line parses as its own record, unless it falls inside an unclosed quoted field.
    ((record_count, (last_record, _)),) = deque(
        enumerate(_iter_csv_records(lines + b"?")), maxlen=1
    )
    return record_count, last_record != ["?"]


def read_headers(
    batches: Iterable[pa.RecordBatch], sheets: dict[str, list], header_row: int
) -> Iterator[pa.RecordBatch]:
    """Replace each file's `file_bytes` with the `headers` of the sheets expected for its `file_name`."""
    for batch in batches:
        files = zip(batch["file_name"].to_pylist(), batch["file_bytes"])
        headers = [
            read_sheet_headers(content.as_py() or b"", sheets[name], header_row)
            for name, content in files
        ]
        headers_array = pa.array(headers, pa.list_(pa.list_(pa.string())))
        yield batch.drop_columns("file_bytes").append_column("headers", headers_array)


def read_records(
    batches: Iterable[pa.RecordBatch],
    datasets: Mapping[str, list],
    header_row: int,
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Parse files into records with the table, file path, file number, position and `names` as string columns.

    Args:
        datasets: Maps each file name to the table, sheet and column names of every dataset to read from it.
    """
    metadata = {
        "table": pa.string(),
        "file_path": pa.string(),
        "file_number": pa.int64(),
        "position": pa.int64(),
    }
    schema = pa.schema(metadata | dict.fromkeys(names, pa.string()))
    records = (
        record
        for file in _files(batches)
        for record in _iter_records(file, datasets, header_row, names)
    )
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
