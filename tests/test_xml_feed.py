"""Catalog and feed read from XML files. All names, accounts and digests are made up for the test."""

import datetime as dt
from decimal import Decimal

from payloom.plans.payroll import PayrollPlan
from payloom.sinks.xml_feed import write_xml_catalog, write_xml_feeds
from payloom.sources.catalog import read_catalog
from payloom.sources.feeds import FEED_ATTRIBUTES, Feeds
from payloom.sources.xml_feed import import_xml, imported_payroll, read_xml_catalog, read_xml_feeds

CATALOG = """<?xml version="1.0" encoding="utf-8"?>
<Datos>
  <Puestos><Puesto Nombre="Packer" SalarioXHora="1200"/></Puestos>
  <TiposJornada>
    <TipoJornada Id="1" Nombre="Day" HoraInicio="06:00:00" HoraFin="14:00:00"/>
    <TipoJornada Id="3" Nombre="Night" HoraInicio="22:00" HoraFin="06:30"/>
  </TiposJornada>
  <Feriados><Feriado Id="1" Nombre="Spring day" Fecha="2026-04-02"/></Feriados>
  <TiposEvento><TipoEvento Id="1" Nombre="Login"/></TiposEvento>
  <TiposMovimiento>
    <TipoMovimiento Id="1" Nombre="Ordinary" Accion="C"/>
    <TipoMovimiento Id="5" Nombre="Fund" Accion="D"/>
  </TiposMovimiento>
  <TiposDeduccion>
    <TipoDeduccion Id="1" Nombre="Fund" EsObligatoria="1" EsPorcentual="1" Valor="0.095" TipoMovimiento="Fund"/>
    <TipoDeduccion Id="2" Nombre="Club" EsObligatoria="0" EsPorcentual="0" Valor="none" TipoMovimiento="Fund"/>
  </TiposDeduccion>
  <Usuarios><Usuario Id="1" Username="boss" PasswordHash="abc" Tipo="1"/></Usuarios>
  <Error><error Codigo="50008" Descripcion="Other"/></Error>
</Datos>"""

FEED = """<Operaciones>
  <FechaOperacion Fecha="2026-03-05">
    <InsertarEmpleado Nombre="Ana &amp; Co" Puesto="Packer" ValorDocumentoIdentidad="0101" CuentaBancaria="A1" Username="ana" Password="xyz"/>
    <AsignarJornada ValorDocumentoIdentidad="0101" Jornada="Day" InicioSemana="2026-03-06"/>
  </FechaOperacion>
  <FechaOperacion Fecha="2026-03-09">
    <MarcaAsistencia ValorDocumentoIdentidad="0101" HoraEntrada="2026-03-09 06:00:00" HoraSalida="2026-03-09 16:30:00"/>
  </FechaOperacion>
  <FechaOperacion Fecha="2026-03-09">
    <MarcaAsistencia ValorDocumentoIdentidad="0101" HoraEntrada="2026-03-09 17:00:00" HoraSalida="2026-03-09 18:00:00"/>
    <EliminarEmpleado ValorDocumentoIdentidad="0999"/>
  </FechaOperacion>
  <FechaOperacion Fecha="2026-03-12"/>
</Operaciones>"""


def test_catalog_and_feed(spark, tmp_path):
    (tmp_path / "catalog.xml").write_text(CATALOG)
    (tmp_path / "feeds").mkdir()
    (tmp_path / "feeds" / "march.xml").write_text(FEED)
    catalog = read_xml_catalog(spark, str(tmp_path / "catalog.xml"))
    found = catalog.document.first().asDict(recursive=True)
    assert found["positions"] == [{"name": "Packer", "hourly_rate": Decimal("1200.0000")}]
    assert [(s["start_minute"], s["end_minute"]) for s in found["shift_types"]] == [(360, 840), (1320, 390)]
    assert found["holidays"][0]["holiday_date"] == dt.date(2026, 4, 2)
    assert [(d["is_mandatory"], d["is_percent"], d["rate"]) for d in found["deduction_types"]] == [(True, True, Decimal("0.0950")), (False, False, None)]
    assert found["accounts"] == [{"username": "boss", "credential_digest": "abc", "role": 1}]

    feeds = read_xml_feeds(spark, str(tmp_path / "feeds"))
    days = [(r.feed_file, r.op_date.day, r.day_pos) for r in feeds.days.orderBy("day_pos").collect()]
    assert days == [("march.xml", 5, 0), ("march.xml", 9, 1), ("march.xml", 9, 2), ("march.xml", 12, 3)]
    hire = feeds.ops["hire"].first()
    assert (hire.document, hire.name, hire.hire_date, hire.username) == ("0101", "Ana & Co", None, "ana")
    assert [(r.pos, r.clock_in[11:16]) for r in feeds.ops["punch"].orderBy("pos").collect()] == [(0, "06:00"), (1, "17:00")]
    assert feeds.ops["termination"].first().document == "0999" and feeds.ops["enrol"].count() == 0

    earned = PayrollPlan(spark, catalog, feeds).earnings.collect()
    assert sorted((r.hours, r.amount) for r in earned) == [(2, Decimal("3600.0000")), (8, Decimal("9600.0000"))]


def test_every_value_comes_back(spark, sf0001, tmp_path):
    texts = ["  Ana  ", "", None, " ", "a\tb\nc\r\nd", "<b>&amp; \"'", "null", "José Ñandú 日本", "007", "2026-02-30", "a  b", "]]>", "-", "x" * 5000]
    day, schema = dt.date(2026, 3, 5), "feed_file string, op_date date, pos int, document string"
    hires = [("a b/1.xml", day, i, t, *[texts[(i + j) % len(texts)] for j in range(6)]) for i, t in enumerate(texts)]
    columns = ["name", "position", "bank_account", "hire_date", "username", "password_digest"]
    none = spark.createDataFrame([], schema + ", deduction_name string, fixed_amount string, shift_name string, week_start string, clock_in string, clock_out string")
    ops = dict.fromkeys(("enrol", "unenrol", "shift", "punch"), none)
    ops["hire"] = spark.createDataFrame(hires + hires[:3], schema + "".join(f", {c} string" for c in columns))
    ops["termination"] = spark.createDataFrame([("a b/1.xml", day + dt.timedelta(i % 2), i // 2, "1") for i in range(24)] + [("2", day, 0, None)], schema)
    days = [("a b/1.xml", day, 0), ("a b/1.xml", day, 1), ("a b/1.xml", day, 1), ("empty", day, 0)]
    feeds = Feeds(spark.createDataFrame(days, "feed_file string, op_date date, day_pos int"), ops)

    write_xml_feeds(feeds, f"{tmp_path}/feeds")
    write_xml_catalog(read_catalog(spark, f"{sf0001}/payroll_catalog.parquet"), f"{tmp_path}/catalog")
    found = import_xml(spark, f"{tmp_path}/catalog", f"{tmp_path}/feeds", f"{tmp_path}/tables")
    assert sorted(map(str, found.where("kind = 'hire'").select("feed_file", "op_date", "pos", "document", *columns).collect())) == sorted(
        map(str, ops["hire"].distinct().collect())
    )
    ended = found.where("kind = 'termination'").select("feed_file", "op_date", "pos", "document")
    assert sorted(map(str, ended.collect())) == sorted(map(str, ops["termination"].collect()))
    named = {("a b/1.xml", day), ("a b/1.xml", day + dt.timedelta(1)), ("2", day), ("empty", day)}
    listed = found.where("kind = 'day'").collect()
    assert len(listed) == 4 and {(r.feed_file, r.op_date) for r in listed} == named and {r.pos for r in listed} == {None}

    catalog, stored = imported_payroll(spark, f"{tmp_path}/tables")
    assert catalog.document.first() == spark.read.parquet(f"{sf0001}/payroll_catalog.parquet").select(catalog.document.columns).first()
    assert stored.days.where("feed_file = 'a b/1.xml'").count() == 3 and stored.ops["hire"].count() == len(texts)
    assert PayrollPlan(spark, catalog, stored).weeks.count() == 1


def test_compressed_files_come_back_with_repeated_deliveries_once(spark, tmp_path):
    day, schema = dt.date(2026, 3, 5), "feed_file string, op_date date, pos int, document string"
    ended = [("1", day, 0, "7"), ("1", day, 1, "8"), ("2", day, 0, "7")]
    ops = {"termination": spark.createDataFrame(ended + ended, schema)}
    for kind, columns in FEED_ATTRIBUTES.items():
        ops.setdefault(kind, spark.createDataFrame([], schema + "".join(f", {c} string" for c in columns)))
    days = spark.createDataFrame([("1", day, 0)], "feed_file string, op_date date, day_pos int")

    write_xml_feeds(Feeds(days, ops), f"{tmp_path}/feeds", compression="gzip")
    assert len(list((tmp_path / "feeds").glob("feed_file=*/*.gz"))) == 2
    found = read_xml_feeds(spark, f"{tmp_path}/feeds").ops["termination"]
    assert sorted(map(tuple, found.collect())) == ended
