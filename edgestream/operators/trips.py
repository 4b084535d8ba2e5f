"""Decode bike-trip CSV lines into a five-edge trip graph.

A line has 15 positional fields: trip duration, start and stop time, start
station (id, name, latitude, longitude), end station (same), bike id, user
type, birth year and gender code.  Text fields are double-quoted with
doubled inner quotes.  One trip becomes five edges around a new anonymous
rider::

    Ride        rider -> bike           at stop
    TripFrom    rider -> start station  at start
    TripTo      rider -> end station    at stop
    RiddenFrom  bike  -> start station  at start
    RiddenTo    bike  -> end station    at stop

Everything is a narrow projection (tokenise, validate, ``inline`` five
structs); duplicate deliveries are removed on the parsed, projected fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.functions.text import SIGNED_INTEGER_TEXT, materialize

FIELDS = ["trip_duration", "start_time", "stop_time", "start_station_id", "start_station_name",
          "start_latitude", "start_longitude", "end_station_id", "end_station_name",
          "end_latitude", "end_longitude", "bike_id", "user_type", "birth_year", "gender"]

HEADER_FIRST_FIELD = "tripduration"

# One CSV field after its separating comma: a quoted field (doubled quotes
# inside) or an unquoted run without commas.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

# Trip times: yyyy-[m]m-[d]d hh:mm:ss with an optional fraction of 1-9 digits.
TIME_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?\z"

RELATIONS = ["Ride", "TripFrom", "TripTo", "RiddenFrom", "RiddenTo"]
ID_ROLES = ["rider"] + RELATIONS

REJECT_REASONS = ["header", "short_row", "bad_time", "bad_gender"]

EDGE_COLUMNS = ["record_id", "edge_label", "edge_id", "ts", "edge_count", "src_id", "src_label",
                "dst_id", "dst_label", "ride_id", "trip_duration", "start_time", "stop_time"]


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, unquoted, as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def trip_time(text: Column) -> Column:
    """UTC timestamp truncated to the millisecond, or null unless well formed and real."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_TEXT, i)
    frac_ms = F.rpad(F.substring(part(8), 1, 3), 3, "0")
    secs = F.concat(part(6), F.lit("."), frac_ms).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                              part(4).cast("int"), part(5).cast("int"), secs, F.lit("UTC"))
    ok = F.coalesce(text.rlike(TIME_TEXT), F.lit(False)) & (part(6).cast("int") < 60)
    return F.when(ok, ts)


def rider_gender(code: Column) -> Column:
    """1 Male, 2 Female, any other integer Unknown; null when not an integer."""
    n = code.try_cast("decimal(38,0)")
    return (F.when(~F.coalesce(code.rlike(SIGNED_INTEGER_TEXT), F.lit(False)), F.lit(None).cast("string"))
            .when(n == 1, "Male").when(n == 2, "Female").otherwise("Unknown"))


def stable_id(record_id: Column, role: str) -> Column:
    """32 upper-case hex characters from the record key and role (replays agree)."""
    return F.upper(F.md5(F.concat_ws(":", F.lit("trip"), record_id.cast("string"), F.lit(role))))


def parse_trips(log: DataFrame) -> DataFrame:
    """Every delivered line tokenised, with ``reason`` null for a valid trip."""
    tok = materialize(log.select("record_id", "log_time", "value"),
                      csv_fields(F.col("value")).alias("_f"))
    named = [F.coalesce(F.get(F.col("_f"), i), F.lit("")).alias(name) for i, name in enumerate(FIELDS)]
    staged = materialize(
        tok.select("record_id", "log_time", "value", F.size("_f").alias("n_fields"), *named),
        trip_time(F.col("start_time")).alias("start_ts"),
        trip_time(F.col("stop_time")).alias("stop_ts"),
        rider_gender(F.col("gender")).alias("gender_name"))
    reason = (F.when(F.col("trip_duration") == HEADER_FIRST_FIELD, "header")
              .when(F.col("n_fields") < len(FIELDS), "short_row")
              .when(F.col("start_ts").isNull() | F.col("stop_ts").isNull(), "bad_time")
              .when(F.col("gender_name").isNull(), "bad_gender"))
    return staged.withColumn("reason", reason)


def trip_records(log: DataFrame) -> DataFrame:
    """The fifteen text fields of each distinct non-header line with enough fields."""
    p = parse_trips(log)
    return (p.where((F.col("trip_duration") != HEADER_FIRST_FIELD) & (F.col("n_fields") >= len(FIELDS)))
            .select("record_id", *FIELDS).distinct())


def valid_trips(log: DataFrame, columns: list[str]) -> DataFrame:
    return parse_trips(log).where(F.col("reason").isNull()).select(*columns).distinct()


def trip_rejects(log: DataFrame) -> DataFrame:
    return (parse_trips(log).where(F.col("reason").isNotNull())
            .select("record_id", "log_time", "reason", "value").dropDuplicates(["record_id"]))


def trip_timestamps(records: DataFrame) -> DataFrame:
    return records.select("record_id", "start_time", "stop_time",
                          trip_time(F.col("start_time")).alias("start_ts"),
                          trip_time(F.col("stop_time")).alias("stop_ts"))


def trip_gender(records: DataFrame) -> DataFrame:
    return records.select("record_id", F.col("gender").alias("gender_code"),
                          rider_gender(F.col("gender")).alias("gender"))


def trip_ids(trips: DataFrame) -> DataFrame:
    rid = F.col("record_id")
    return trips.select(
        "record_id", stable_id(rid, "rider").alias("rider_id"),
        stable_id(rid, "Ride").alias("ride_id"), stable_id(rid, "TripFrom").alias("trip_from_id"),
        stable_id(rid, "TripTo").alias("trip_to_id"), stable_id(rid, "RiddenFrom").alias("ridden_from_id"),
        stable_id(rid, "RiddenTo").alias("ridden_to_id"))


TRIP_COLUMNS = ["record_id", "start_ts", "stop_ts", "trip_duration", "start_time", "stop_time",
                "start_station_id", "start_station_name", "start_latitude", "start_longitude",
                "end_station_id", "end_station_name", "end_latitude", "end_longitude",
                "bike_id", "user_type", "birth_year", "gender_name"]


def trip_edges(trips: DataFrame, with_properties: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Five edges per trip, linked to the Ride edge by ``ride_id``; columns of the trip in ``keep`` come first.

    ``with_properties`` adds property structs for the edge and both
    endpoints: riders carry userType, birthYear and gender; stations name,
    latitude and longitude; bikes nothing (null); the Ride edge its times and
    duration, the other four the Ride edge's id.
    """
    rid = F.col("record_id")
    rider, ride = stable_id(rid, "rider"), stable_id(rid, "Ride")
    null = F.lit(None).cast("string")
    c = F.col
    def vertex_p(name=null, lat=null, lon=null, utype=null, byear=null, gender=null):
        return F.struct(name.alias("name"), lat.alias("latitude"), lon.alias("longitude"),
                        utype.alias("userType"), byear.alias("birthYear"), gender.alias("gender"))

    def edge_p(start=null, stop=null, duration=null, ride_id=null):
        return F.struct(start.alias("startTime"), stop.alias("stopTime"), duration.alias("tripDuration"),
                        ride_id.alias("rideId"))
    rider_p = vertex_p(utype=c("user_type"), byear=c("birth_year"), gender=c("gender_name"))
    no_p = F.when(F.lit(False), vertex_p())

    def station_p(side):
        return vertex_p(c(f"{side}_station_name"), c(f"{side}_latitude"), c(f"{side}_longitude"))
    ride_p = edge_p(c("start_time"), c("stop_time"), c("trip_duration"))
    link_p = edge_p(ride_id=ride)

    def edge(label, ts, src, src_label, dst, dst_label, src_p, dst_p, is_ride=False):
        fields = [
            rid.alias("record_id"), F.lit(label).alias("edge_label"),
            stable_id(rid, label).alias("edge_id"), c(ts).alias("ts"),
            F.lit(1).cast("bigint").alias("edge_count"),
            src.alias("src_id"), F.lit(src_label).alias("src_label"),
            dst.alias("dst_id"), F.lit(dst_label).alias("dst_label"),
            (null if is_ride else ride).alias("ride_id"),
            (c("trip_duration") if is_ride else null).alias("trip_duration"),
            (c("start_time") if is_ride else null).alias("start_time"),
            (c("stop_time") if is_ride else null).alias("stop_time")]
        if with_properties:
            fields += [(ride_p if is_ride else link_p).alias("edge_props"), src_p.alias("src_props"),
                       dst_p.alias("dst_props")]
        return F.struct(*fields)
    bike, start, end = c("bike_id"), c("start_station_id"), c("end_station_id")
    return trips.select(*keep, F.inline(F.array(
        edge("Ride", "stop_ts", rider, "User", bike, "Bike", rider_p, no_p, is_ride=True),
        edge("TripFrom", "start_ts", rider, "User", start, "Station", rider_p, station_p("start")),
        edge("TripTo", "stop_ts", rider, "User", end, "Station", rider_p, station_p("end")),
        edge("RiddenFrom", "start_ts", bike, "Bike", start, "Station", no_p, station_p("start")),
        edge("RiddenTo", "stop_ts", bike, "Bike", end, "Station", no_p, station_p("end")),
    )))


def trip_vertices(trips: DataFrame) -> DataFrame:
    """Rider, bike and both stations of each trip, with their text attributes."""
    rid = F.col("record_id")
    null = F.lit(None).cast("string")

    def vertex(role, vid, label, name=null, lat=null, lon=null, utype=null, byear=null, gender=null):
        return F.struct(rid.alias("record_id"), F.lit(role).alias("role"), vid.alias("vertex_id"),
                        F.lit(label).alias("vertex_label"), name.alias("name"), lat.alias("latitude"),
                        lon.alias("longitude"), utype.alias("user_type"), byear.alias("birth_year"),
                        gender.alias("gender"))
    c = F.col
    return trips.select(F.inline(F.array(
        vertex("rider", stable_id(rid, "rider"), "User", utype=c("user_type"), byear=c("birth_year"),
               gender=c("gender_name")),
        vertex("bike", c("bike_id"), "Bike"),
        vertex("start_station", c("start_station_id"), "Station", c("start_station_name"),
               c("start_latitude"), c("start_longitude")),
        vertex("end_station", c("end_station_id"), "Station", c("end_station_name"),
               c("end_latitude"), c("end_longitude")),
    )))

