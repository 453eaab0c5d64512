"""The flight warehouse as lazy plans over one folder of raw tables."""

from __future__ import annotations

from copy import copy
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.relational import broadcast_bounded
from tarmac.plans import dimensions, facts
from tarmac.plans.weather import weather_readings
from tarmac.sources import files
from tarmac.sources.landing import FlightFolder, Landed, within_names
from tarmac.sources.tables import RawTables


class FlightModel:
    """Builds dimensions, the fact and their joins from the raw tables.

    Dimension sizes are bounded by the dictionaries they are built from, so
    the dictionary row counts (read from file footers) decide whether a
    dimension may be broadcast.
    """

    def __init__(self, spark: SparkSession, folder: str, flight_glob: str = "*.csv"):
        self.spark = spark
        self.raw = RawTables(spark, folder, flight_glob)
        self.arrived: Landed | None = None

    def delivering(self, arrived: Landed) -> "FlightModel":
        """The same model with the rows of one micro-batch as its only delivered flights."""
        other = copy(self)
        other.raw = replace(self.raw, delivered=arrived.rows, texts=None, _cache={})
        other.arrived = arrived
        return other

    def from_files(self, flights: str, airlines: str, airports: str, weather: str) -> "FlightModel":
        """The same model fed by delivered text files: a folder of flight CSVs,
        the '^'-separated airline dictionary, and the airport and weather CSVs.
        The dictionaries and the weather are landed now, the flight files when a
        load reads them. Time-zone shapes still come from the folder of tables."""
        other = copy(self)
        other.raw = replace(
            self.raw, texts=FlightFolder(self.spark, flights, self.raw.flight_glob),
            given={"airline_directory": files.read_airline_file(self.spark, airlines),
                   "airport_directory": files.read_airport_file(self.spark, airports),
                   "weather_hourly": files.read_weather_file(self.spark, weather)}, _cache={})
        return other

    def flight_files(self) -> DataFrame:
        """Names (file_name) of the delivered flight files."""
        return self.arrived.files if self.arrived else self.raw.flight_files()

    def arrivals(self, wanted: DataFrame) -> Landed:
        """The flight rows of the files named in `wanted` (file_name), and what is wrong with those files."""
        if self.raw.texts is not None:
            return self.raw.texts.land(wanted)
        names = wanted.select("file_name")
        rows = within_names(self.raw.flights(), "source_file", names).join(
            names.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")
        problems = self.arrived.problems.join(names, "file_name", "left_semi") if self.arrived else (
            names.where("false").withColumn("problem", F.lit("")))
        return Landed(rows, names, problems)

    # bounds -------------------------------------------------------------
    @property
    def airport_bound(self) -> int:
        return self.raw.row_count("airport_directory")

    @property
    def airline_bound(self) -> int:
        return self.raw.row_count("airline_directory")

    # dimensions ---------------------------------------------------------
    def dim_airline(self) -> DataFrame:
        return dimensions.build_dim_airline(self.raw.flights(), self.raw.airline_directory())

    def dim_airport(self) -> DataFrame:
        return dimensions.build_dim_airport(self.raw.flights(), self.raw.airport_directory(),
                                            self.raw.zone_shapes())

    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.raw.flights())

    def dim_weather(self) -> DataFrame:
        return dimensions.build_dim_weather(self.spark)

    # facts --------------------------------------------------------------
    def membership(self) -> facts.Membership:
        return facts.membership(self.raw.airport_directory(), self.raw.airline_directory(),
                                self.airport_bound, self.airline_bound)

    def classified(self) -> DataFrame:
        return facts.classify(facts.prepare_flights(self.raw.flights(with_city=False)),
                              self.membership())

    def fact(self, start: int | Column = 1, as_delivered: bool = False) -> DataFrame:
        classified = self.classified()
        return facts.numbered_facts(classified, facts.chunk_stats(classified).filter("accepted"),
                                    weather_readings(self.raw.weather_hourly()), start, as_delivered)

    def fact_measures(self) -> DataFrame:
        """The fact without flight_id, which spares numbering the rows."""
        return facts.enrich(facts.kept_of_accepted(self.classified()),
                            weather_readings(self.raw.weather_hourly()))

    def partial_totals(self) -> DataFrame:
        """Partial sums of the fact's measures, for grand totals."""
        return facts.partial_totals(facts.kept_of_accepted(self.classified()),
                                    weather_readings(self.raw.weather_hourly()))

    # broadcast-ready dimensions for star joins ----------------------------
    def airline_side(self) -> DataFrame:
        """Airline attributes to join to the fact (see `airline_names`)."""
        return broadcast_bounded(dimensions.airline_names(self.raw.airline_directory()),
                                 self.airline_bound)

    def airport_side(self, with_city: bool = True) -> DataFrame:
        """Airport attributes to join to the fact; the city needs one
        aggregate over the flights, the rest comes from the directory."""
        if with_city:
            dim = self.dim_airport()
        else:
            dim = dimensions.with_timezones(
                dimensions.directory_airports(self.raw.airport_directory()), self.raw.zone_shapes())
        return broadcast_bounded(dim, self.airport_bound)
