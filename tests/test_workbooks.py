import io
import re
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.etree.ElementTree import fromstring

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallyhouse.operators.vouchers import DEFAULT_POLICY
from tallyhouse.plans import workbooks
from tallyhouse.plans.vouchers import period_folder
from tallyhouse.plans.vouchers_sql import VOUCHER_MONTHLY_REPORT
from tallyhouse.schemas import (
    EXCLUSION_LISTS,
    REPORT_HEADINGS,
    SHEET_HEADINGS,
    WORKBOOK_NAMES,
)
from tallyhouse.sinks import workbooks as workbook_sink
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.workbooks import WorkbookFolder
from tallyhouse.sources.xlsx import iter_sheet_rows
from tests.builders import (
    NOON,
    build_xlsx_from_xml,
    payroll_folder,
    build_workbook_bytes,
    write_tables,
    build_zip_bytes,
)
from tests.comparing import assert_rows, run_sql

BY_TEAM_OPTIONS = {
    "group_by": "team",
    "file_path": "team || '.xlsx'",
    "order_by": ["id"],
}
STAFF_HEADINGS = ["MATRICULA", "EMPRESA", "TITULO DO CARGO", "Sindicato"]


def build_active_employee_rows(*ids):
    return [
        STAFF_HEADINGS,
        *[[employee_id, "7", "Analista", "SIND SP"] for employee_id in ids],
    ]


def test_parses_workbook_built_from_raw_xml():
    shared_strings_xml = (
        "<si><t> padded </t></si><si><t/></si>"
        "<si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>phonetic</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" s="1"/></row>'
        '<row r="5"><c r="A5" s="1"><v>45769.75</v></c><c s="2"><v>59</v></c>'
        '<c s="3"><v>2.50</v></c><c s="4"><v>0.5</v></c><c s="1"><v>1E+30</v></c></row>'
        '<row><c r="AB6" t="inlineStr"><is><t>a_x000D_b &amp; c</t></is></c>'
        '<c t="str"><f>A1</f><v>result</v></c></row>'
    )
    assert list(
        iter_sheet_rows(io.BytesIO(build_xlsx_from_xml(sheet_xml, shared_strings_xml)))
    ) == [
        (0, [" padded ", None, "rich"]),
        (4, ["2025-04-22", "1900-02-28", "2.50", "0.5", "1E+30"]),
        (5, [None] * 27 + ["a\rb & c", "result"]),
    ]


def test_parses_1904_date_system():
    content = build_xlsx_from_xml(
        '<row><c s="1"><v>1</v></c></row>', "", '<workbookPr date1904="1"/>'
    )
    assert list(iter_sheet_rows(io.BytesIO(content))) == [(0, ["1904-01-02"])]


@pytest.mark.parametrize(
    ("grid", "expected"),
    [
        (
            [
                ["b", "other", "a", "b"],
                ["1", "x", "2", "3"],
                [None, "y"],
                [],
                [None, None, "4"],
            ],
            [
                (0, ["b", "a", "b"]),
                (1, ["1", "2", "3"]),
                (2, [None] * 3),
                (4, [None, "4", None]),
            ],
        ),
        ([["other"], ["x"], ["x"]], [(0, []), (1, []), (2, [])]),
        ([[], ["a"]], [(1, [])]),
        ([], []),
    ],
)
def test_column_pruning_preserves_all_rows(grid, expected):
    content = build_workbook_bytes(grid)
    assert (
        list(iter_sheet_rows(io.BytesIO(content), headings=["a", "b", "absent"]))
        == expected
    )
    assert [row_no for row_no, _ in iter_sheet_rows(io.BytesIO(content))] == [
        row_no for row_no, _ in expected
    ]


def test_unreadable_workbooks_are_skipped_and_recorded(spark, tmp_path, out):
    long_sheet_xml = "<row><c><v>1</v></c></row>" * 25_000
    # These files are intentionally corrupt.
    corrupt_files = {
        "empty.xlsx": b"",
        "cut.xlsx": build_workbook_bytes([["a"]])[:-40],
        "other.xlsx": build_zip_bytes({"note.txt": "no workbook"}),
        "late error.xlsx": build_xlsx_from_xml(long_sheet_xml + "<row><c></row>"),
        "lost string.xlsx": build_xlsx_from_xml('<row><c t="s"><v>4</v></c></row>'),
    }
    files = {
        **corrupt_files,
        "x/LONG.XLSX": build_xlsx_from_xml(long_sheet_xml),
        "old.xls": build_workbook_bytes([[1]]),
    }
    data_dir = write_tables(
        tmp_path,
        landing_files=[(path, NOON, content) for path, content in files.items()],
    )
    cells_df = workbooks.workbook_cells(spark, data_dir, str(out))
    assert_rows(cells_df, [("x/LONG.XLSX", row_no, 0, "1") for row_no in range(25_000)])
    assert {
        row.path for row in Table(out / "unreadable_workbooks").read().collect()
    } == set(corrupt_files)


def test_workbook_round_trip_preserves_values(spark, out):
    special_chars = " <a> & {b} <>\r\n\x00_x0041_ 😀 "
    df = spark.createDataFrame(
        [
            (2**62, special_chars, date(2025, 4, 22), Decimal("-0.10"), 2.5),
            (None, None, date(1800, 1, 2), None, None),
        ],
        "id long, words string, day date, amount decimal(9,2), days double",
    )
    folder = WorkbookFolder(out)
    headings = {name: f"<{name}>" for name in df.columns}
    team_df = df.selectExpr("*", "'g' AS team")
    manifest_df = folder.replace(team_df, headings, **BY_TEAM_OPTIONS)
    assert_rows(manifest_df, [("g", "g.xlsx", 2, 1)])

    content = Path(f"{folder.files_folder()}/g.xlsx").read_bytes()
    assert list(iter_sheet_rows(io.BytesIO(content))) == [
        (0, list(headings.values())),
        (1, [None, None, "1800-01-02"]),
        (2, [str(2**62), special_chars, "2025-04-22", "-0.10", "2.5"]),
    ]
    xml = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml").decode()
    assert '<c r="C3" s="1"><v>45769</v></c><c r="D3"><v>-0.10</v></c>' in xml


def test_task_failures_leave_no_partial_or_duplicate_workbooks(spark, out, monkeypatch):
    df = spark.range(400).selectExpr("id", "string(id % 40) AS team")
    folder = WorkbookFolder(out)
    original_write_package = workbook_sink._write_package

    def export(failing_attempts):
        written_targets = []

        def fail_on_second_file(target, rows_xml):
            if written_targets and TaskContext.get().attemptNumber() < failing_attempts:
                target.write(b"half a workbook")
                raise OSError("machine lost")
            written_targets.append(target)
            return original_write_package(target, rows_xml)

        monkeypatch.setattr(workbook_sink, "_write_package", fail_on_second_file)
        folder.replace(df, {"id": "id"}, **BY_TEAM_OPTIONS)

    with pytest.raises(Exception, match="machine lost"):
        export(failing_attempts=2)
    assert not folder.exists()

    export(failing_attempts=1)
    files = list(Path(str(folder.files_folder())).iterdir())
    assert sorted(file.name for file in files) == sorted(
        f"{team}.xlsx" for team in range(40)
    )
    assert all(len(list(iter_sheet_rows(file))) == 11 for file in files)


@pytest.fixture(scope="module")
def landing_rows():
    return [
        *payroll_folder(
            "a",
            ATIVOS=build_active_employee_rows(1, "002", 3, 4, 5),
            FÉRIAS=[
                ["DIAS DE FÉRIAS", "MATRICULA", "MATRICULA"],
                [2, 1, 2],
                [],
                [None, None, 2],
            ],
            DESLIGADOS=[
                [" DATA DEMISSÃO", "MATRICULA "],
                [date(2025, 5, 2), 2],
                ["logo", 5],
            ],
            ADMISSÃO_ABRIL=[["MATRICULA ", "Admissão"], [1, date(2025, 5, 14)]],
            EXTERIOR=[["Cadastro"], [3]],
            APRENDIZ=[["Matricula"], [4]],
        ),
        *payroll_folder(
            "../b",
            ATIVOS=build_active_employee_rows(1, 3),
            Base_sindicato_x_valor=[
                [],
                [None, "x"],
                ["São Paulo", 10],
                [],
                [],
                ["São Paulo", 99],
            ],
        ),
        *payroll_folder(""),
        *payroll_folder(
            "a/old",
            ATIVOS=build_active_employee_rows(1),
            FÉRIAS=None,
            APRENDIZ=None,
            ESTÁGIO=b"",
        ),
        *payroll_folder(
            "c", ATIVOS=[["MATRICULA", "EMPRESA ", "TITULO DO CARGO"], [1, "7"]]
        ),
        *payroll_folder("d", ATIVOS=b"PK"),
        ("e/ativos.xlsx", NOON, build_workbook_bytes(build_active_employee_rows(1))),
    ]


@pytest.fixture(scope="module")
def landing_dir(landing_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("landing"), landing_files=landing_rows)


EXPECTED_FOLDER_CHECKS = [
    *[(folder, True, "", "", "") for folder in ("a", "../b", "")],
    ("a/old", False, "APRENDIZ.xlsx,FÉRIAS.xlsx", "ESTÁGIO.xlsx", ""),
    ("c", False, "", "", "EMPRESA,Sindicato"),
    ("d", False, "", "ATIVOS.xlsx", None),
]


def test_folder_check(spark, landing_dir):
    assert_rows(
        workbooks.workbook_folder_check(spark, landing_dir), EXPECTED_FOLDER_CHECKS
    )


def test_column_check(spark, landing_dir):
    failed_df = (
        workbooks.workbook_column_check(spark, landing_dir).where("NOT ok").drop("ok")
    )
    assert_rows(
        failed_df, [("c/ATIVOS.xlsx", "EMPRESA,Sindicato"), ("d/ATIVOS.xlsx", None)]
    )


def test_lookup_load_reads_expected_cell_ranges(spark, landing_dir):
    assert_rows(
        workbooks.workbook_lookup_load(spark, landing_dir)
        .where("folder = '../b'")
        .drop("folder"),
        [
            ("state_rates", 1, None, None, None, None),
            ("state_rates", 2, "São Paulo", "São Paulo", None, 10),
            ("union_calendar", 2, "SIND SP", "SIND SP", 22.0, None),
        ],
    )


def test_run_computes_benefits_for_each_valid_folder_independently(
    spark, landing_rows, landing_dir, out
):
    report_df = workbooks.voucher_workbook_run(spark, landing_dir, str(out))
    assert_rows(
        report_df.select("folder", "employee_id", "total_amount"),
        [
            ("a", 1, 800),
            ("a", 2, 520),
            ("a", 4, 880),
            ("../b", 1, 220),
            ("../b", 3, 220),
        ],
    )
    folder = period_folder(out, DEFAULT_POLICY)
    assert_rows(Table(folder / "validation").read(), EXPECTED_FOLDER_CHECKS)
    assert_rows(
        Table(folder / "withheld").read().select("folder", "employee_id"), [("a", 5)]
    )
    assert Table(folder / "manifest").read().count() == len(landing_rows)

    files_dir = Path(str(WorkbookFolder(folder / "workbooks").files_folder()))
    sheets = {
        str(file.parent.relative_to(files_dir)): [
            row for _, row in iter_sheet_rows(file)
        ]
        for file in Path(str(out)).rglob("VR_MENSAL_CALCULADO.xlsx")
    }
    assert {name: len(rows) for name, rows in sheets.items()} == {
        "a": 4,
        "%../b": 3,
        ".": 1,
    }
    assert sheets["."] == [list(REPORT_HEADINGS.values())]
    assert sheets["a"][2][8:] == [
        "2025-05-02",
        None,
        "13",
        "40.0000",
        "520.00",
        "416.00",
        "104.00",
    ]
    location_row = (
        Table(folder / "workbook_locations").read().where("owner = 'a'").first()
    )
    assert location_row.location == f"file:{files_dir}/a/VR_MENSAL_CALCULADO.xlsx"


def test_publish_uses_stable_paths_and_overwrites_on_rerun(
    spark, landing_dir, tmp_path, out
):
    name = "saida/VR_MENSAL_CALCULADA.xlsx"
    rejection_reasons = dict.fromkeys(["a/old", "c", "d"], "failed_validation")
    assert_rows(
        workbooks.voucher_outbox_publish(spark, landing_dir, str(out)),
        [
            ("a", "published", f"a/{name}", f"{out}/a/{name}", 3, 2200),
            ("../b", "published", f"_../b/{name}", f"{out}/_../b/{name}", 2, 440),
            ("", "published", name, f"{out}/{name}", 0, 0),
            *[
                (folder, "rejected", None, None, None, None)
                for folder in rejection_reasons
            ],
        ],
    )
    assert_rows(
        Table(out / "rejected_folders").read().select("folder", "reason"),
        rejection_reasons.items(),
    )

    updated_dir = write_tables(
        tmp_path / "in",
        landing_files=payroll_folder("a", ATIVOS=build_active_employee_rows(9)),
    )
    rerun_df = workbooks.voucher_report_publish(spark, updated_dir, str(out), name)
    assert_rows(rerun_df, [("a", "published", f"a/{name}", f"{out}/a/{name}", 1, 880)])
    (_, headings), (_, row) = iter_sheet_rows(f"{out}/a/{name}")
    assert (headings, row[0]) == (list(REPORT_HEADINGS.values()), "9")
    assert len(list(tmp_path.rglob("*.xlsx"))) == 3
    with pytest.raises(ValueError, match="relative path"):
        workbooks.voucher_report_publish(spark, updated_dir, str(out), "../report.xlsx")


def test_large_report_is_split_across_sheets_of_one_workbook(spark, tmp_path, out):
    ids_by_folder = {"three": range(1, 26), "two": range(1, 21)}
    folders = [
        payroll_folder(name, ATIVOS=build_active_employee_rows(*ids))
        for name, ids in ids_by_folder.items()
    ]
    data_dir = write_tables(tmp_path / "in", landing_files=sum(folders, []))
    result_df = workbooks.voucher_report_publish(
        spark, data_dir, str(out), "r.xlsx", rows_per_sheet=10
    )
    assert_rows(
        result_df.select("status", "relative_path", "n_rows", "total_amount"),
        [
            ("published", "three/r.xlsx", 25, 25 * 880),
            ("published", "two/r.xlsx", 20, 20 * 880),
        ],
    )
    assert len(list(Path(str(out)).rglob("*.xlsx"))) == 2
    for (name, ids), n_sheets in zip(ids_by_folder.items(), (3, 2)):
        path = f"{out}/{name}/r.xlsx"
        for sheet_no in range(n_sheets):
            headings, *rows = (cells for _, cells in iter_sheet_rows(path, sheet_no))
            assert headings == list(REPORT_HEADINGS.values())
            assert [int(row[0]) for row in rows] == list(ids[10 * sheet_no :][:10])
        with zipfile.ZipFile(path) as package:
            parts = {
                f"/{part}": fromstring(package.read(part))
                for part in package.namelist()
            }
        declared_parts = {
            entry.get("PartName") for entry in parts["/[Content_Types].xml"]
        }
        sheet_parts = {part for part in parts if "worksheets/" in part}
        assert (
            len(sheet_parts) == len(parts["/xl/workbook.xml"][0]) == n_sheets
            and sheet_parts <= declared_parts
        )


def test_sheet_is_filled_to_xlsx_row_limit(spark, out):
    df = spark.range(1_048_577).selectExpr("id", "'g' AS team")
    folder = WorkbookFolder(out)
    assert_rows(
        folder.replace(df, {"id": "id"}, **BY_TEAM_OPTIONS),
        [("g", "g.xlsx", 1_048_577, 2)],
    )
    overflow_rows = list(iter_sheet_rows(f"{folder.files_folder()}/g.xlsx", 1))
    assert overflow_rows == [(0, ["id"]), (1, ["1048575"]), (2, ["1048576"])]


def test_folder_names_are_escaped_to_prevent_path_traversal_and_collisions(
    spark, tmp_path, out
):
    escaped_paths = {
        "a/..": "a/_..",
        "a/_..": "a/__..",
        "/a//.": "_/a/_/_.",
        "_/": "__/_",
        "...": "...",
    }
    data_dir = write_tables(
        tmp_path / "in", landing_files=sum(map(payroll_folder, escaped_paths), [])
    )
    result_df = workbooks.voucher_report_publish(spark, data_dir, str(out), "r.xlsx")
    expected = {
        folder: f"{out}/{path}/r.xlsx" for folder, path in escaped_paths.items()
    }
    assert_rows(result_df.select("folder", "report_path"), expected.items())
    assert set(map(str, tmp_path.rglob("*.xlsx"))) == set(expected.values())


def test_reloading_folder_overwrites_only_its_rows(spark, landing_dir, tmp_path, out):
    loaded_df = workbooks.workbook_records_load(spark, landing_dir, str(out))
    movements_df = loaded_df.where("folder = 'a' AND role != 'employees'")
    assert_rows(
        movements_df.select(
            "role", "row_no", "employee_id", "vacation_days", "termination_date"
        ),
        [
            ("abroad", 1, 3, None, None),
            ("admissions", 1, None, None, None),
            ("apprentice", 1, None, None, None),
            ("terminations", 1, 2, None, date(2025, 5, 2)),
            ("terminations", 2, 5, None, None),
            ("vacations", 1, 1, 2.0, None),
            ("vacations", 3, None, None, None),
        ],
    )

    # For the reload, the landing area is a plain directory tree instead of a Parquet table.
    for path, _, content in payroll_folder(
        "tree/a", ATIVOS=build_active_employee_rows(9)
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    reloaded_df = workbooks.workbook_records_load(
        spark, str(tmp_path / "tree"), str(out)
    )
    assert_rows(
        reloaded_df.select("folder", "employee_id"),
        [("a", 9), ("../b", 1), ("../b", 3), ("a/old", 1), ("c", 1)],
    )


def _sheets_as_tables(contents):
    """Parse one folder's workbooks into per-sheet tables, row by row in plain Python."""
    files = {role: io.BytesIO(contents[name]) for role, name in WORKBOOK_NAMES.items()}
    grids = {role: dict(iter_sheet_rows(file)) for role, file in files.items()}
    if not set(STAFF_HEADINGS) <= set(grids["employees"].get(0, [])):
        raise KeyError("columns")
    tables = {"exclusion_lists": []}
    for role, grid in grids.items():
        if role not in SHEET_HEADINGS:
            tables[role] = [(row_no, *cells[:2]) for row_no, cells in grid.items()]
            continue
        headings = [
            (heading or "").strip(" ") if role == "terminations" else heading
            for heading in grid.pop(0, [])
        ]
        records = [
            dict(reversed(list(zip(headings, cells)))) for cells in grid.values()
        ]
        rows = [
            tuple(map(record.get, SHEET_HEADINGS[role].values())) for record in records
        ]
        if role in EXCLUSION_LISTS:
            tables["exclusion_lists"] += [(*row, role) for row in rows]
        else:
            tables[role] = rows
    return tables


def test_run_matches_sql_report_for_each_sample_folder(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    contents_by_folder = {}
    for file in pq.read_table(data_dir / "landing_files.parquet").to_pylist():
        folder, _, name = file["path"].rpartition("/")
        contents_by_folder.setdefault(folder, {})[name] = file["content"]

    expected = []
    for folder, contents in contents_by_folder.items():
        try:
            tables = _sheets_as_tables(contents)
        except (KeyError, zipfile.BadZipFile):
            continue
        tables_dir = write_tables(tmp_path / re.sub(r"\W", "_", folder), **tables)
        report_rows = run_sql(tables_dir, VOUCHER_MONTHLY_REPORT).to_pylist()
        expected += [(folder, *row.values()) for row in report_rows]
    assert expected
    assert_rows(workbooks.voucher_workbook_run(spark, str(data_dir)), expected)
