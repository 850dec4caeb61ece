"""Explicit source schemas. No schema is inferred at read time."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# I-94 arrival record columns, in file order. See docs/data_model.md for descriptions.
ARRIVALS = _schema(
    cicid=_LONG,
    i94yr=_DOUBLE,
    i94mon=_DOUBLE,
    i94cit=_DOUBLE,
    i94res=_DOUBLE,
    i94port=_TEXT,
    arrdate=_DOUBLE,
    i94mode=_DOUBLE,
    i94addr=_TEXT,
    depdate=_DOUBLE,
    i94bir=_DOUBLE,
    i94visa=_DOUBLE,
    count=_DOUBLE,
    dtadfile=_TEXT,
    visapost=_TEXT,
    occup=_TEXT,
    entdepa=_TEXT,
    entdepd=_TEXT,
    entdepu=_TEXT,
    matflag=_TEXT,
    biryear=_DOUBLE,
    dtaddto=_TEXT,
    gender=_TEXT,
    insnum=_TEXT,
    airline=_TEXT,
    admnum=_LONG,
    fltno=_TEXT,
    visatype=_TEXT,
)

COUNTRY_CODES = _schema(code=_TEXT, name=_TEXT)

TEMPERATURES = _schema(
    dt=_DATE,
    average_temperature=_DOUBLE,
    average_temperature_uncertainty=_DOUBLE,
    city=_TEXT,
    country=_TEXT,
    latitude=_TEXT,
    longitude=_TEXT,
)

# Temperature history: one measurement per date and city.
READINGS = _schema(dt=_DATE, city=_TEXT, country=_TEXT, average_temperature=_DOUBLE)

DEMOGRAPHICS = _schema(
    city=_TEXT,
    state=_TEXT,
    median_age=_DOUBLE,
    male_population=_INT,
    female_population=_INT,
    total_population=_INT,
    number_of_veterans=_INT,
    foreign_born=_INT,
    average_household_size=_DOUBLE,
    state_code=_TEXT,
    race=_TEXT,
    count=_INT,
)

AIRPORTS = _schema(
    ident=_TEXT,
    type=_TEXT,
    name=_TEXT,
    elevation_ft=_TEXT,
    continent=_TEXT,
    iso_country=_TEXT,
    iso_region=_TEXT,
    municipality=_TEXT,
    gps_code=_TEXT,
    iata_code=_TEXT,
    local_code=_TEXT,
    coordinates=_TEXT,
)

# Raw text files, one row per line; line_no starts at 1 in each file.
LINES = _schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
REJECTED_LINES = StructType([*LINES, StructField("problem", _TEXT)])

# Natural keys: the columns expected to uniquely identify a row in each source.
ARRIVAL_KEY = ("cicid",)
COUNTRY_CODE_KEY = ("code",)
TEMPERATURE_KEY = ("dt", "city", "country")
DEMOGRAPHICS_KEY = ("city", "state", "state_code", "race")
AIRPORT_KEY = ("gps_code", "local_code")
