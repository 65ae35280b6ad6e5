"""Declared table specs: schema, key, required columns and storage layout.

A spec drives casting at staging time, table creation, load modes and the
key and column-contract checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    text_limit: int | None = 256
    allowed_types: dict[str, tuple[type, ...]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "long": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable struct from ``"name type, name type, ..."`` with the simple types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Staging table of the activity log, in the log's field order.
STAGING_EVENTS = TableSpec(
    "staging_events",
    _schema(
        "artist string, auth string, first_name string, gender string, item_in_session int, "
        "last_name string, length double, level string, location string, method string, page string, "
        "registration double, session_id int, song string, status int, ts bigint, user_agent string, "
        "user_id int"
    ),
    text_limit=None,
)

# Ordered JSON field list that fills STAGING_EVENTS, one path per column.
LOG_JSON_PATHS = (
    "$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName", "$.length",
    "$.level", "$.location", "$.method", "$.page", "$.registration", "$.sessionId", "$.song",
    "$.status", "$.ts", "$.userAgent", "$.userId",
)

# Staging table of the song catalogue; JSON keys match the column names.
STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema(
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, duration double, "
        "year int"
    ),
    text_limit=None,
)

# Raw schemas as the sources write them (used to read JSON without inference).
SONG_RECORD_SCHEMA = STAGING_SONGS.schema
LOG_RECORD_SCHEMA = _schema(
    "artist string, auth string, firstName string, gender string, itemInSession long, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId long, song string, status long, ts long, userAgent string, userId string"
)

SONGPLAYS_HASHED = TableSpec(
    "songplays",
    _schema(
        "songplay_id string, start_time timestamp_ntz, user_id int, level string, song_id string, "
        "artist_id string, session_id int, location string, user_agent string"
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id"),
)

SONGPLAYS = TableSpec(
    "songplays",
    _schema(
        "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
        "artist_id string, session_id int, location string, user_agent string"
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id"),
    partition_by=("year", "month"),
)

USERS = TableSpec(
    "users",
    _schema("user_id int, first_name string, last_name string, gender string, level string"),
    key=("user_id",),
    required=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _schema("song_id string, title string, artist_id string, year int, duration double"),
    key=("song_id",),
    required=("song_id", "title", "duration"),
    partition_by=("year",),
)

ARTISTS = TableSpec(
    "artists",
    _schema("artist_id string, name string, location string, latitude double, longitude double"),
    key=("artist_id",),
    required=("artist_id", "name"),
)

TIME = TableSpec(
    "time",
    _schema(
        "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
    ),
    key=("start_time",),
    required=("start_time",),
    partition_by=("year", "month"),
)

# Text-typed copy of the daily event export: the 17 CSV columns in header order.
EVENT_CSV_SCHEMA = _schema(
    "artist string, auth string, firstName string, gender string, itemInSession string, "
    "lastName string, length string, level string, location string, method string, page string, "
    "registration string, sessionId string, song string, status string, ts string, userId string"
)

# Typed session events with snake-case names.
SESSION_EVENTS = TableSpec(
    "session_events",
    _schema(
        "artist string, auth string, first_name string, gender string, item_in_session int, "
        "last_name string, length double, level string, location string, method string, page string, "
        "registration double, session_id int, song string, status int, ts bigint, user_id int"
    ),
    text_limit=None,
)

# The eleven columns the session tables need, in extract order.
SESSION_EXTRACT_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "sessionId", "song", "userId",
)

PLAYS_BY_SESSION = TableSpec(
    "artist_songs_by_session",
    _schema("session_id int, item_in_session int, artist_name string, song_title string, song_length double"),
    key=("session_id", "item_in_session"),
)

PLAYS_BY_USER_SESSION = TableSpec(
    "artist_song_user_by_session",
    _schema(
        "user_id int, session_id int, item_in_session int, song string, artist_name string, user_name string"
    ),
    key=("user_id", "session_id", "item_in_session"),
)

LISTENERS_BY_SONG = TableSpec(
    "user_for_song",
    _schema("song string, user_id int, user_name string"),
    key=("song", "user_id"),
)
