"""Read the payroll catalog and the operation feed from XML files.

Both documents keep every value in attributes. The catalog is one ``Datos`` element with eight
lists. A feed file is an ``Operaciones`` element with one ``FechaOperacion`` for each day, which
holds that day's operations in order; a day without operations still counts as a feed day.
The results have the columns of the Parquet inputs, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import parse_date
from payloom.rules import KINDS
from payloom.sinks.store import write_table
from payloom.sources.catalog import CATALOG_LISTS, Catalog, read_catalog
from payloom.sources.feeds import COMMON, FEED_ATTRIBUTES, LANDING_COLUMNS, Feeds, from_landing_rows, landing_schema

#: Catalog list -> its element, the element of an entry, and the attribute and type of each column.
CATALOG_ELEMENTS = {
    "positions": ("Puestos", "Puesto", {"name": ("Nombre", "string"), "hourly_rate": ("SalarioXHora", "decimal(19,4)")}),
    "shift_types": (
        "TiposJornada", "TipoJornada",
        {"id": ("Id", "int"), "name": ("Nombre", "string"), "start_minute": ("HoraInicio", "minute"), "end_minute": ("HoraFin", "minute")},
    ),
    "holidays": ("Feriados", "Feriado", {"id": ("Id", "int"), "name": ("Nombre", "string"), "holiday_date": ("Fecha", "date")}),
    "event_types": ("TiposEvento", "TipoEvento", {"id": ("Id", "int"), "name": ("Nombre", "string")}),
    "movement_types": (
        "TiposMovimiento", "TipoMovimiento",
        {"id": ("Id", "int"), "name": ("Nombre", "string"), "action": ("Accion", "string")},
    ),
    "deduction_types": (
        "TiposDeduccion", "TipoDeduccion",
        {
            "id": ("Id", "int"), "name": ("Nombre", "string"), "is_mandatory": ("EsObligatoria", "flag"),
            "is_percent": ("EsPorcentual", "flag"), "rate": ("Valor", "decimal(6,4)"), "movement_name": ("TipoMovimiento", "string"),
        },
    ),
    "accounts": (
        "Usuarios", "Usuario",
        {"username": ("Username", "string"), "credential_digest": ("PasswordHash", "string"), "role": ("Tipo", "int")},
    ),
    "error_codes": ("Error", "error", {"code": ("Codigo", "int"), "description": ("Descripcion", "string")}),
}

#: Operation kind -> its element, and the attribute of each raw column.
OPERATION_ELEMENTS = {
    "hire": (
        "InsertarEmpleado",
        {
            "name": "Nombre", "position": "Puesto", "bank_account": "CuentaBancaria", "hire_date": "FechaContratacion",
            "username": "Username", "password_digest": "Password",
        },
    ),
    "termination": ("EliminarEmpleado", {}),
    "enrol": ("AsociaEmpleadoConDeduccion", {"deduction_name": "TipoDeduccion", "fixed_amount": "MontoFijo"}),
    "unenrol": ("DesasociaEmpleadoConDeduccion", {"deduction_name": "TipoDeduccion"}),
    "shift": ("AsignarJornada", {"shift_name": "Jornada", "week_start": "InicioSemana"}),
    "punch": ("MarcaAsistencia", {"clock_in": "HoraEntrada", "clock_out": "HoraSalida"}),
}
DOCUMENT = "ValorDocumentoIdentidad"


def _entries(element: str, attributes: list[str]) -> str:
    fields = ", ".join(f"`_{a}`: string" for a in attributes)
    return f"`{element}` array<struct<{fields}>>"


def _typed(value: Column, kind: str) -> Column:
    if kind == "minute":
        parts = F.split(value, ":")
        return (F.try_element_at(parts, F.lit(1)).try_cast("int") * 60 + F.try_element_at(parts, F.lit(2)).try_cast("int")).cast("int")
    if kind == "flag":
        return F.lower(F.trim(value)).isin("1", "true")
    return F.trim(value).try_cast(kind) if kind != "string" else value


def read_xml_catalog(spark: SparkSession, path: str) -> Catalog:
    """The catalog document; an absent list is empty, an unreadable value null."""
    schema = ", ".join(
        f"`{outer}` struct<{_entries(inner, [a for a, _ in columns.values()])}>" for outer, inner, columns in CATALOG_ELEMENTS.values()
    )
    document = spark.read.format("xml").options(rowTag="Datos", ignoreSurroundingSpaces=False).schema(schema).load(path)

    def listed(name: str) -> Column:
        outer, inner, columns = CATALOG_ELEMENTS[name]
        return F.transform(
            F.col(f"{outer}.{inner}"),
            lambda e: F.struct(*[_typed(e[f"_{attribute}"], kind).alias(c) for c, (attribute, kind) in columns.items()]),
        ).alias(name)

    return Catalog(document.select(*map(listed, CATALOG_ELEMENTS)))


def read_xml_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every day element and every operation of the XML files under ``path``, as landing rows.

    Files are named by their ``feed_file=`` folder, or by themselves without one. ``pos`` numbers the
    operations of a kind within one file and date, also where a file names the date more than once;
    ``day_pos`` numbers the day elements of a file. Values stay as delivered, outer spaces and empty
    texts included; absent attributes are null, and so is the date of a day without a readable one.
    A row is one day, so tasks never hold a whole file.
    """
    elements = [_entries(element, [DOCUMENT, *columns.values()]) for element, columns in OPERATION_ELEMENTS.values()]
    days = (
        spark.read.format("xml").options(rowTag="FechaOperacion", ignoreSurroundingSpaces=False)
        .schema(f"`_Fecha` string, {', '.join(elements)}, feed_file string").load(path)
        .withColumn("feed_file", F.coalesce("feed_file", F.col("_metadata.file_name")))
        .withColumn("place", F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()))
    )
    values = [c for c in LANDING_COLUMNS if c not in ("kind", "feed_file", "op_date", "pos", "day_pos")]

    def operations(kind: str) -> Column:
        element, columns = OPERATION_ELEMENTS[kind]
        named = {"document": DOCUMENT} | columns

        def row(e: Column, i: Column) -> Column:
            texts = [(e[f"_{named[c]}"] if c in named else F.lit(None).cast("string")).alias(c) for c in values]
            return F.struct(F.lit(kind).alias("kind"), i.alias("number"), *texts)

        return F.coalesce(F.transform(element, row), F.array())

    day = F.array(F.struct(F.lit("day").alias("kind"), F.lit(0).alias("number"), *[F.lit(None).cast("string").alias(c) for c in values]))
    rows = days.select("feed_file", parse_date(F.trim("_Fecha")).alias("op_date"), "place", F.inline(F.concat(day, *map(operations, OPERATION_ELEMENTS))))
    of_date = F.when(F.col("kind") != "day", F.col("op_date"))
    number = F.row_number().over(Window.partitionBy("kind", "feed_file", of_date).orderBy("place", "number")) - 1
    placed = rows.withColumn("number", number)
    return placed.withColumns(
        {"pos": F.when(F.col("kind") != "day", F.col("number")), "day_pos": F.when(F.col("kind") == "day", F.col("number"))}
    ).select(LANDING_COLUMNS)


def read_xml_feeds(spark: SparkSession, path: str) -> Feeds:
    """The feed days and the six operation feeds of all XML files under ``path``.

    Each feed reads the files again: to use more than one, import the files first.
    """
    return from_landing_rows(read_xml_rows(spark, path))


def import_xml(spark: SparkSession, catalog_path: str, feed_path: str, root: str) -> DataFrame:
    """Read the catalog and all feed files once and store them as tables that the payroll runs on.

    Returns one row per operation, and one of kind ``day`` for each file and date.
    """
    write_table(read_xml_catalog(spark, catalog_path).document, f"{root}/payroll_catalog.parquet")
    catalog = read_catalog(spark, f"{root}/payroll_catalog.parquet")
    for name in CATALOG_LISTS:
        write_table(catalog.entries(name), f"{root}/catalog/{name}")
    # Numbering the operations has gathered them by kind already: they are written from there.
    read_xml_rows(spark, feed_path).write.mode("errorifexists").partitionBy("kind").parquet(f"{root}/feed")
    rows = spark.read.schema(landing_schema()).parquet(f"{root}/feed")
    columns = list(dict.fromkeys(["kind", *COMMON, *[c for kind in KINDS for c in FEED_ATTRIBUTES[kind]]]))
    days = rows.where("kind = 'day'").select(columns).distinct()
    return days.unionByName(rows.where("kind <> 'day'").select(columns))


def imported_payroll(spark: SparkSession, root: str) -> tuple[Catalog, Feeds]:
    """The catalog and the feeds that :func:`import_xml` stored, as a payroll plan takes them."""
    feed = spark.read.schema(landing_schema()).parquet(f"{root}/feed")
    return read_catalog(spark, f"{root}/payroll_catalog.parquet"), from_landing_rows(feed)
