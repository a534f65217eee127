"""Helpers for building XLSX and CSV files that mimic field office deliveries."""

import csv
import io
import math
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from tests.support.tables import BASE_TIMESTAMP
from tripweave.schemas import SURVEY_LAYOUTS, ZONE_REGISTRY, Layout

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell, from its attributes up to but excluding its closing tag."""


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships {PACKAGE_XMLNS}>{''.join(entries)}</Relationships>"


def workbook(
    sheets: dict[str, list[list]], *, shared: bool = True, addressed: bool = True
) -> bytes:
    """Build an XLSX file with shared or inline strings and optional row and cell references."""
    strings: list[str] = []

    def build_cell_xml(value: object, address: str) -> str:
        tag_start = f'<c r="{address}"' if addressed else "<c"
        if value is None:
            return "" if addressed else "<c/>"
        if isinstance(value, RawCell):
            return f"{tag_start} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_start}><v>{value!r}</v></c>"
        text = escape(value).replace("\r", "_x000D_")
        strings.append(f'<t xml:space="preserve">{text}</t>')
        if shared:
            return f'{tag_start} t="s"><v>{len(strings) - 1}</v></c>'
        return f'{tag_start} t="inlineStr"><is>{strings[-1]}</is></c>'

    def build_row_xml(number: int, values: list) -> str:
        cells = "".join(
            build_cell_xml(value, f"{'A' * (n // 26)}{chr(65 + n % 26)}{number}")
            for n, value in enumerate(values)
        )
        return (
            (f'<row r="{number}">{cells}</row>' if cells else "")
            if addressed
            else f"<row>{cells}</row>"
        )

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [("worksheet", f"/xl/tab{n}.xml") for n in range(len(sheets))] + [
        ("sharedStrings", "text.xml")
    ] * shared
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:

        def write_part(name: str, xml: str) -> None:
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)

        write_part(
            "_rels/.rels",
            _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        )
        write_part(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        write_part(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(*relationships)
        )
        for n, rows in enumerate(sheets.values()):
            rows_xml = "".join(
                build_row_xml(number, values)
                for number, values in enumerate(rows, start=1)
            )
            write_part(
                f"xl/tab{n}.xml",
                f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        write_part(
            "xl/text.xml",
            f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{text}</si>' for text in strings)}</sst>",
        )
    return buffer.getvalue()


def build_csv(rows: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode("latin-1")


def build_sheet_rows(layout: Layout, rows: list[dict]) -> list[list]:
    """Build the header and data rows with reversed column order, one extra column, and NaN as empty cells."""
    columns = ["remark", *reversed(layout.types)]

    def get_cell_value(row: dict, name: str) -> object:
        return (
            None
            if isinstance(row.get(name), float) and math.isnan(row[name])
            else row.get(name)
        )

    return [
        [name.upper() for name in columns],
        *([get_cell_value(row, name) for name in columns] for row in rows),
    ]


def build_registry_workbook(zones: list[dict]) -> bytes:
    title_rows = [["Zones"], ["DEP", "REG"], [], ["Edition"], [2017]]
    return workbook(
        {
            "Notes": [["DEP"]],
            ZONE_REGISTRY.sheet: title_rows + build_sheet_rows(ZONE_REGISTRY, zones),
        }
    )


def build_delivery_files(
    tables: dict[str, list[dict]], deliveries: list[str]
) -> dict[str, bytes]:
    """Split each raw table in `src_row` order into one chunk per delivery and return file contents by path."""
    files = {}
    for index, delivery in enumerate(sorted(deliveries)):
        sheets = {}
        for layout in SURVEY_LAYOUTS:
            rows = sorted(tables[layout.raw_table], key=lambda row: row["src_row"])
            chunk_size = math.ceil(len(rows) / len(deliveries))
            chunk = build_sheet_rows(
                layout, rows[index * chunk_size : (index + 1) * chunk_size]
            )
            if layout.sheet:
                sheets[layout.sheet] = chunk
            content = (
                workbook(sheets, shared=index % 2 == 0)
                if layout.sheet
                else build_csv(chunk)
            )
            files[f"{delivery}/{layout.file_name}"] = content
    return files


def build_survey_file_rows(files: dict[str, bytes]) -> list[dict]:
    """Build one `survey_files` row per file."""
    return [
        dict(
            zip(["delivery", "file_name"], path.split("/")),
            file_path=path,
            modified_at=BASE_TIMESTAMP,
            file_bytes=content,
        )
        for path, content in files.items()
    ]


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)
