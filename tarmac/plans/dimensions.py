"""Conformed dimensions built from the flight files and the dictionaries.

Every builder is a lazy DataFrame plan. Observed codes come from one
aggregate over the flight rows (partial aggregation collapses hot carriers
and hubs map-side); the dictionaries are small, fixed-size inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tarmac import schemas
from tarmac.functions.codes import city_name, is_blank, normalize_code, state_from_region, strip
from tarmac.functions.dates import calendar_attributes, parse_mixed_date
from tarmac.operators.geo import assign_timezone
from tarmac.operators.relational import keep_first

# Countries and territories whose airports form the airport dimension.
US_COUNTRIES = ("US", "PR", "VI", "MP")
MAX_AIRLINE_CODE_LENGTH = 2

# The weather dimension: WMO code bands with their category and whether the
# weather is adverse for flying (category_id, code from, code to,
# description, category, adverse).
WEATHER_CATEGORIES = (
    (0, 0, 0, "No clouds", "Clear", False),
    (1, 1, 3, "Few clouds to overcast", "Clear", False),
    (2, 45, 48, "Fog", "Fog", False),
    (3, 51, 55, "Drizzle", "Rain", True),
    (4, 56, 57, "Drizzle that freezes", "Freezing Rain", True),
    (5, 61, 65, "Steady rain", "Rain", True),
    (6, 66, 67, "Rain that freezes", "Freezing Rain", True),
    (7, 71, 75, "Snowfall", "Snow", True),
    (8, 77, 77, "Grains of snow", "Snow", True),
    (9, 80, 82, "Showers of rain", "Rain", True),
    (10, 85, 86, "Showers of snow", "Snow", True),
    (11, 95, 95, "Thunderstorm without hail", "Storm", True),
    (12, 96, 99, "Thunderstorm with hail", "Storm", True),
)


# ------------------------------------------------------------------ airline

def observed_carriers(flights: DataFrame) -> DataFrame:
    """Distinct normalized carrier codes of the flight rows, NULL excluded."""
    return (flights.select(normalize_code("op_unique_carrier").alias("code"))
            .filter(F.col("code").isNotNull()).distinct())


def first_airline_names(airline_directory: DataFrame) -> DataFrame:
    """(code, name, line_no): each normalized code's first directory row that
    has both a code and a name; the name is stripped and may be empty."""
    named = (airline_directory
             .filter(F.col("iata_code").isNotNull() & F.col("name").isNotNull())
             .select(normalize_code("iata_code").alias("code"),
                     strip("name").alias("name"), "line_no"))
    return keep_first(named, ["code"], ["line_no"])


def build_dim_airline(flights: DataFrame, airline_directory: DataFrame) -> DataFrame:
    """Carriers seen in flights, named from their first directory row.

    A code is dropped when no directory row names it, when its first name is
    blank (even if a later row names it), or when it is longer than two
    characters. Sorted by code.
    """
    return dim_airline_from(observed_carriers(flights), airline_directory)


def dim_airline_from(observed: DataFrame, airline_directory: DataFrame) -> DataFrame:
    """The airline dimension from a table of observed codes (`code`)."""
    named = first_airline_names(airline_directory)
    return (observed.join(named, "code")
            .filter((F.col("name") != "") & (F.length("code") <= MAX_AIRLINE_CODE_LENGTH))
            .select(F.col("code").alias("airline_code"), F.col("name").alias("airline_name"))
            .orderBy("airline_code"))


def known_airline_codes(airline_directory: DataFrame) -> DataFrame:
    """Directory codes an observed carrier can be named from; as with
    airports, a flight's carrier is in the airline dimension exactly when
    its normalized code is in this set."""
    return (first_airline_names(airline_directory)
            .filter((F.col("name") != "") & (F.length("code") <= MAX_AIRLINE_CODE_LENGTH))
            .select(F.col("code").alias("airline_code")))


def airline_names(airline_directory: DataFrame) -> DataFrame:
    """(airline_code, airline_name) for every code the airline dimension
    could hold. Joined to the fact it gives exactly the dimension's names,
    since every fact carrier is observed, without scanning the flights."""
    return (first_airline_names(airline_directory)
            .filter((F.col("name") != "") & (F.length("code") <= MAX_AIRLINE_CODE_LENGTH))
            .select(F.col("code").alias("airline_code"), F.col("name").alias("airline_name")))


def airline_warnings(flights: DataFrame, airline_directory: DataFrame) -> DataFrame:
    """(code, problem) for observed carriers the dimension drops."""
    named = first_airline_names(airline_directory)
    obs = observed_carriers(flights).join(named, "code", "left")
    return obs.select("code", F.when(F.col("name").isNull(), "no directory name")
                      .when(F.col("name") == "", "blank first name")
                      .when(F.length("code") > MAX_AIRLINE_CODE_LENGTH, "code too long")
                      .alias("problem")).filter(F.col("problem").isNotNull())


# ------------------------------------------------------------------ airport

def airport_entries(flights: DataFrame) -> DataFrame:
    """(code, city, role, source_file, row_num): each normalized origin (role
    0, with its city) and destination (role 1, no city) of the flight rows, with
    the first row of the file that has it. Later rows never decide a city, and
    leaving them out here spares sorting all flights by airport."""
    entries = flights.select(F.explode(F.array(
        F.struct(normalize_code("origin").alias("code"),
                 F.col("origin_city_name").alias("city"), F.lit(0).alias("role")),
        F.struct(normalize_code("dest").alias("code"),
                 F.lit(None).cast("string").alias("city"), F.lit(1).alias("role")),
    )).alias("e"), "source_file", "row_num").select("e.*", "source_file", "row_num")
    return (entries.filter(F.col("code").isNotNull()).groupBy("code", "city", "role", "source_file")
            .agg(F.min("row_num").alias("row_num")))


def first_entries(entries: DataFrame) -> DataFrame:
    """(code, city_text): the city of each code's first entry in (role,
    file, row) order. The rule composes: first entries per file, merged
    again with this function, equal the first entries of all files."""
    return (entries.groupBy("code")
            .agg(F.min_by("city", F.struct("role", "source_file", "row_num")).alias("city_text")))


def airport_observations(flights: DataFrame) -> DataFrame:
    """(code, city_text): every normalized origin or dest code once, with the
    origin city of its first origin row in (file, row) order; NULL city text
    for a code seen only as a destination."""
    return first_entries(airport_entries(flights))


def us_airport_directory(airport_directory: DataFrame,
                         countries: tuple[str, ...] = US_COUNTRIES) -> DataFrame:
    """Directory rows of US and territory airports with a usable code,
    normalized, the lowest airport_id winning for a repeated code."""
    usable = (airport_directory
              .filter(F.col("iso_country").isin(*countries)
                      & F.col("iata_code").isNotNull() & ~is_blank("iata_code"))
              .withColumn("code", normalize_code("iata_code")))
    return keep_first(usable, ["code"], ["airport_id"])


def airport_matches(flights: DataFrame, airport_directory: DataFrame) -> DataFrame:
    """Used airports matched to the directory, before time zones: one row per
    code with both coordinates."""
    return matches_from(airport_observations(flights), airport_directory)


def matches_from(observations: DataFrame, airport_directory: DataFrame) -> DataFrame:
    """Airport matches from (code, city_text) observations."""
    directory = us_airport_directory(airport_directory)
    return (observations.join(directory, "code")
            .filter(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
            .select(F.col("code").alias("airport_code"),
                    F.col("name").alias("airport_name"),
                    city_name("city_text").alias("city"),
                    state_from_region("iso_region").alias("state"),
                    "latitude_deg", "longitude_deg", "type"))


def known_airport_codes(airport_directory: DataFrame) -> DataFrame:
    """Directory codes a used airport can match (US and territories, usable
    code, both coordinates of the first row). A flight's own codes are
    observed by definition, so a normalized flight code is in the airport
    dimension exactly when it is in this set; no flight scan is needed."""
    return (us_airport_directory(airport_directory)
            .filter(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
            .select(F.col("code").alias("airport_code")))


def directory_airports(airport_directory: DataFrame) -> DataFrame:
    """Airport-dimension attributes of every directory airport a flight
    could use, without the city (which only the flights give); joined to the
    fact it gives the dimension's attributes without scanning the flights."""
    return (us_airport_directory(airport_directory)
            .filter(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
            .select(F.col("code").alias("airport_code"), F.col("name").alias("airport_name"),
                    F.lit(None).cast("string").alias("city"),
                    state_from_region("iso_region").alias("state"),
                    "latitude_deg", "longitude_deg", "type"))


def with_timezones(matched: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    zones = assign_timezone(matched, zone_shapes, "airport_code")
    dec = DecimalType(9, 6)
    return (matched.join(zones, "airport_code", "left")
            .select("airport_code", "airport_name", "city", "state",
                    F.col("latitude_deg").cast(dec).alias("latitude"),
                    F.col("longitude_deg").cast(dec).alias("longitude"),
                    "timezone", "type"))


def build_dim_airport(flights: DataFrame, airport_directory: DataFrame,
                      zone_shapes: DataFrame) -> DataFrame:
    """Airports used by flights with name, city, state, coordinates and zone."""
    return with_timezones(airport_matches(flights, airport_directory), zone_shapes)


# --------------------------------------------------------------------- date

def parsed_flight_dates(flights: DataFrame) -> DataFrame:
    return flights.select("source_file", "row_num", "fl_date",
                          parse_mixed_date("fl_date").alias("flight_date"))


def build_dim_date(flights: DataFrame) -> DataFrame:
    """One row per date observed in the flight files (not a continuous
    calendar); unreadable dates are skipped."""
    dates = (flights.select(parse_mixed_date("fl_date").alias("flight_date"))
             .filter(F.col("flight_date").isNotNull()).distinct())
    return dim_date_from(dates)


def dim_date_from(dates: DataFrame) -> DataFrame:
    """The date dimension from a table of distinct observed dates."""
    return dates.select("flight_date", *calendar_attributes("flight_date"))


# ------------------------------------------------------------ observations

OBSERVATIONS = "source_file string, kind string, code string, flight_date date, city string, " \
               "role int, row_num int"


def file_observations(flights: DataFrame) -> DataFrame:
    """What each delivered file contributes to the dimensions, one small
    table per file: its carrier codes, its parsed dates, and for each airport
    code the first entry (role, row) with its origin city.

    The dimensions depend on the flight rows only through these, and each
    part merges across files (distinct values, first entry in file order),
    so a load observes only the files it has not seen and still builds the
    same dimensions as a scan of every file.
    """
    carriers = (flights.select("source_file", normalize_code("op_unique_carrier").alias("code"))
                .filter(F.col("code").isNotNull()).distinct()
                .select("source_file", F.lit("carrier").alias("kind"), "code"))
    dates = (flights.select("source_file", parse_mixed_date("fl_date").alias("flight_date"))
             .filter(F.col("flight_date").isNotNull()).distinct()
             .select("source_file", F.lit("date").alias("kind"), "flight_date"))
    airports = (airport_entries(flights).groupBy("source_file", "code")
                .agg(F.min_by(F.struct("role", "row_num", "city"), F.struct("role", "row_num")).alias("f"))
                .select("source_file", F.lit("airport").alias("kind"), "code",
                        F.col("f.city").alias("city"), F.col("f.role").alias("role"),
                        F.col("f.row_num").alias("row_num")))
    return (carriers.unionByName(dates, allowMissingColumns=True)
            .unionByName(airports, allowMissingColumns=True)
            .select("source_file", "kind", "code", "flight_date", "city",
                    F.col("role").cast("int"), F.col("row_num").cast("int")))


def dimensions_from_observations(observations: DataFrame, airline_directory: DataFrame,
                                 airport_directory: DataFrame, zone_shapes: DataFrame,
                                 spark: SparkSession) -> dict[str, DataFrame]:
    """The four dimensions from merged per-file observations."""
    carriers = observations.filter(F.col("kind") == "carrier").select("code").distinct()
    dates = observations.filter(F.col("kind") == "date").select("flight_date").distinct()
    airports = first_entries(observations.filter(F.col("kind") == "airport")
                             .select("code", "city", "role", "source_file", "row_num"))
    return {
        "dim_airline": dim_airline_from(carriers, airline_directory),
        "dim_airport": with_timezones(matches_from(airports, airport_directory), zone_shapes),
        "dim_date": dim_date_from(dates),
        "dim_weather": build_dim_weather(spark),
    }


# ------------------------------------------------------------------ weather

def build_dim_weather(spark: SparkSession) -> DataFrame:
    """The thirteen fixed WMO weather bands."""
    return spark.createDataFrame(list(WEATHER_CATEGORIES), schemas.DIM_WEATHER)
