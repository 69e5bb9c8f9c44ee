"""Test xlsx and PDF decoding. All files, including the malformed ones, are synthetic."""

import io
import zipfile
import zlib

from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, make_df, write_tables
from tierbook.plans import loading
from tierbook.sources import xlsx
from tierbook.sources.files import decode_workbooks, read_folder
from tierbook.sources.inputs import Inputs
from tierbook.sources.pdf_tables import decode_pdf_tables
from tierbook.sources.warehouse import Warehouse

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(rows_xml, date1904=0):
    """Build a workbook with `rows_xml` in its first sheet (stored second). Styles 1 and 2 are dates; 3 and 4 are not."""
    targets = {
        "a": ("worksheet", "other.xml"),
        "b": ("worksheet", "/xl/tabs/first.xml"),
    }
    targets |= {"c": ("styles", "styles.xml"), "d": ("sharedStrings", "texts.xml")}
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{part}"/>'
        for rel_id, (rel_type, part) in targets.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165, 166)
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{date1904}"/>
            <sheets><sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{RELATIONSHIPS_NAMESPACE}">{relationships_xml}</Relationships>',
        "xl/styles.xml": f"""<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="d\\-mmm"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/><numFmt numFmtId="166" formatCode="h:mm"/>
            </numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>{styles_xml}</cellXfs></styleSheet>""",
        "xl/texts.xml": f"<sst {SPREADSHEET_XMLNS}><si><t/></si><si><r><t> Zo</t></r><r><t>ë </t></r><rPh><t>x</t></rPh></si></sst>",
        "xl/other.xml": f'<worksheet {SPREADSHEET_XMLNS}><sheetData><row r="1"><c><v>0</v></c></row></sheetData></worksheet>',
        "xl/tabs/first.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_reads_all_cell_types():
    content = make_workbook(
        """<row r="2"><c r="B2" t="s"><v>1</v></c><c t="inlineStr"><is><t>a_x000D_b</t></is></c><c r="F2" s="1"/></row>
        <row r="3"><c r="A3" t="s"><v>0</v></c></row>
        <row><c><f>1+1</f><v>2.50</v></c><c t="e"><v>#N/A</v></c>
        <c t="b"><v>0</v></c><c t="str" s="1"><v>7</v></c></row>
        <row r="9"><c r="AA9" s="3"><v>45000</v></c><c s="4"><v>0.5</v></c></row>"""
    )
    assert list(xlsx.read_first_tab(content)) == [
        (1, [None, " Zoë ", "a\rb"]),
        (3, ["2.50", "#N/A", "FALSE", "7"]),
        (8, [None] * 26 + ["45000", "0.5"]),
    ]


def test_reads_1900_and_1904_date_systems():
    row_xml = '<row><c s="1"><v>45662.99</v></c><c s="2"><v>59</v></c><c s="2"><v>61</v></c><c s="1"><v>-1</v></c></row>'
    assert list(xlsx.read_first_tab(make_workbook(row_xml))) == [
        (0, ["2025-01-05", "1900-02-28", "1900-03-01", "-1"])
    ]
    assert list(xlsx.read_first_tab(make_workbook(row_xml, 1))) == [
        (0, ["2029-01-06", "1904-02-29", "1904-03-02", "-1"])
    ]


def test_decodes_workbook_folder_and_reports_malformed_files(spark, tmp_path):
    row_xml = "<row><c><v>1</v></c></row>"
    malformed_files = {
        "cut.xlsx": make_workbook(row_xml)[:900],
        "text.xlsx": b"To follow.",
    }
    malformed_files["late_fault.xlsx"] = make_workbook(row_xml * 12_000 + "<")
    for name, content in (
        malformed_files
        | {"good.xlsx": make_workbook(row_xml * 12_000), "notes.txt": b"x"}
    ).items():
        (tmp_path / name).write_bytes(content)
    decoded = decode_workbooks(read_folder(spark, str(tmp_path), "*.xlsx"), "path")
    file_name = F.substring_index("path", "/", -1)
    assert_same_rows(
        decoded.rows.groupBy(file_name).agg(F.count_distinct("row_no")),
        [("good.xlsx", 12_000)],
    )
    assert_same_rows(decoded.unreadable.select(file_name), zip(malformed_files))


def test_workbook_ingestion_matches_uploading_scanned_rows(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    scanned_rows = loading.scan_workbooks(spark, sample_dir, warehouse.folder).collect()
    uploads = inputs["workbook_files"].drop("content").collect()
    lookups = {name: inputs[name].collect() for name in ("territories", "service_map")}
    uploads_dir = write_tables(
        tmp_path / "in", uploads=uploads, statement_rows=scanned_rows, **lookups
    )

    for _ in range(2):
        lines_df = loading.ingest_workbooks(spark, sample_dir, warehouse.folder)
        assert_matches_sql(
            lines_df.withColumnRenamed("workbook_id", "upload_id"),
            uploads_dir,
            "map_statement_lines",
        )
    unreadable_ids = {
        row.workbook_id for row in warehouse.read("unreadable_workbooks").collect()
    }
    assert unreadable_ids and unreadable_ids.isdisjoint(
        row.workbook_id for row in scanned_rows
    )
    assert unreadable_ids <= {
        row.workbook_id for row in warehouse.read("workbook_quarantine").collect()
    }


def make_pdf(*pages):
    """Build a PDF with pages stored in reverse order, a simple font F1, and a font F2 with a ToUnicode CMap."""
    page_refs = " ".join(f"{10 + 2 * index} 0 R" for index in range(len(pages)))
    fonts = b"4 0 << /F1 5 0 R /F2 6 0 R >>"
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: f"<< /Type /Pages /Kids [{page_refs}] /Resources << /Font 4 0 R >> >>".encode(),
        3: b"<< /Type /ObjStm /N 1 /First 4 /Filter /FlateDecode >> stream\n%s\nendstream"
        % zlib.compress(fonts),
        5: b"<< /Type /Font /Encoding /WinAnsiEncoding >>",
        6: b"<< /Type /Font /ToUnicode 7 0 R >>",
        7: b"<< >> stream\n1 beginbfchar <0001> <0141> endbfchar "
        b"1 beginbfrange <0002> <0003> <0061> endbfrange endstream",
    }
    for index, page in reversed(list(enumerate(pages))):
        objects[10 + 2 * index] = b"<< /Type /Page /Contents %d 0 R >>" % (
            11 + 2 * index
        )
        objects[11 + 2 * index] = (
            b"<< /Filter /FlateDecode >> stream\n%s\nendstream"
            % zlib.compress(page.encode())
        )
    body = b"".join(b"%d 0 obj %s endobj\n" % entry for entry in objects.items())
    return b"%PDF-1.5\n" + body + b"trailer << /Root 1 0 R >>\n%%EOF"


def make_pdf_content_stream(*fragments):
    return " ".join(
        f"BT /F1 10 Tf {x} {y} Td ({text}) Tj ET" for x, y, text in fragments
    )


def test_reconstructs_pdf_table_across_pages(spark):
    # Text fragments are unordered, amounts are right-aligned, baselines vary slightly, and one name is split into words.
    first_page = make_pdf_content_stream(
        (322, 680.4, "9.00"), (20, 680, "Clinic"), (62, 680, "A"), (150, 679.7, "K-1")
    )
    first_page += " " + make_pdf_content_stream((150, 700, "Banner"))
    second_page = make_pdf_content_stream(
        (20, 700, "MN 55101"), (20, 680, "Lab"), (150, 680, "K-2"), (311, 680, "120.00")
    )
    third_page = make_pdf_content_stream((60, 700, "Total"), (335, 700, "10,129.00"))
    files = [
        (1, make_pdf(first_page, second_page, third_page)),
        (2, make_pdf(first_page)[:200]),
        (3, None),
        (4, make_pdf("")),
    ]
    decoded = decode_pdf_tables(
        make_df(spark, "upload_id bigint, content binary", files),
        "upload_id",
        min_columns=3,
    )
    expected = [
        [None, "Banner", None],
        ["Clinic A", "K-1", "9.00"],
        ["MN 55101", None, None],
        ["Lab", "K-2", "120.00"],
        ["Total", None, "10,129.00"],
    ]
    assert_same_rows(
        decoded.rows, [(1, row_no, cells) for row_no, cells in enumerate(expected)]
    )
    assert_same_rows(decoded.unreadable.select("upload_id"), [(2,), (3,), (4,)])


def test_pdf_lines_are_split_into_cells_or_reported_as_unreadable(spark, tmp_path):
    banner = "          A banner over three columns"
    header = "Name      Invoice  Item      Net  Rate    Comm"
    record = "Clinic A  9001     K-1     12.00          1.80  paid late"
    header_stream = make_pdf_content_stream((20, 720, banner), (20, 700, header))
    body_stream = make_pdf_content_stream((20, 680, record))
    offset_stream = "BT /F1 10 Tf 20 680 Td [({})] TJ ET".format(
        record.replace(" ", ") -600 (")
    )
    form_xobject = (
        b"8 0 obj << /Subtype /Form /Matrix [1 0 0 1 0 -20] >> stream\n%s\nendstream endobj\n"
        % body_stream.encode()
    )
    xobject_pdf = make_pdf(f"{header_stream} 1 0 0 1 0 20 cm /Body Do").replace(
        b"trailer", form_xobject + b"trailer"
    )
    readable = [
        make_pdf(f"{header_stream} {body_stream}"),
        make_pdf(f"{header_stream} {offset_stream}"),
        xobject_pdf.replace(b"/Font 4 0 R", b"/Font 4 0 R /XObject << /Body 8 0 R >>"),
        make_pdf(f"0 1 -1 0 800 0 cm {header_stream} {body_stream}").replace(
            b"/Type /Pages", b"/Type /Pages /Rotate 90"
        ),
        make_pdf(header_stream, "", body_stream),
    ]
    unreadable = [
        make_pdf(body_stream.replace("paid late", "")),
        make_pdf(f"0 1 -1 0 800 0 cm {header_stream}"),
        make_pdf(f"2 Tc {header_stream}"),
    ]
    files = [
        {"pdf_id": pdf_id, "content": content}
        for pdf_id, content in enumerate(readable + unreadable)
    ]
    result_df = loading.extract_pdf_grids(
        spark, write_tables(tmp_path / "in", pdf_files=files), str(tmp_path / "out")
    )

    expected_grid = [[None, banner.strip(), *[None] * 4], header.split()]
    expected_grid.append(
        ["Clinic A", "9001", "K-1", "12.00", None, "1.80", "paid late"]
    )
    assert_same_rows(
        result_df,
        [
            (pdf_id, *row)
            for pdf_id in range(len(readable))
            for row in enumerate(expected_grid)
        ],
    )
    unreadable_df = Warehouse(spark, str(tmp_path / "out")).read("unreadable_pdfs")
    assert_same_rows(
        unreadable_df.select("pdf_id", "page"),
        [(4, 2), (5, None), (6, None), (7, None)],
    )
