"""Declared schemas of the raw input tables, applied on read."""

from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILMS = _struct(("film_id", _L), ("title", _S), ("genres", _S))
FILM_RATINGS = _struct(("user_id", _L), ("film_id", _L), ("rating", _D), ("rated_at", _L))

LISTING_PAGES = _struct(("page_id", _L), ("url", _S), ("fetched_at", T.TimestampNTZType()), ("html", _S))
COUNTIES = _struct(("county", _S), ("province", _S))

ARTISTS = _struct(("artist_id", _L), ("name", _S), ("url", _S), ("picture_url", _S),
                  ("genre_vec", T.ArrayType(T.FloatType())))
ARTIST_PLAYS = _struct(("user_id", _L), ("artist_id", _L), ("weight", _L))
ARTIST_PAGES = _struct(("page_id", _L), ("artist_id", _L), ("kind", _S), ("url", _S),
                       ("fetched_at", T.TimestampNTZType()), ("html", _S))
PREFERENCES = _struct(("user_id", _L), ("kind", _S), ("subject", _S), ("position", _I), ("rating", _S))

# Diaries are read as all-string tables: their numeric columns hold text.
GLUCOSE_LOG = _struct(*[(c, _S) for c in ("cohort", "subject", "date", "time", "glucose", "type", "comments")])
FOOD_LOG = _struct(*[(c, _S) for c in ("cohort", "subject", "date", "time", "picture", "description",
                                       "calories", "balance", "quality")])

SENSOR_INT_COLUMNS = ["hr", "posture", "battery_level", "hr_confidence", "br_confidence", "gsr",
                      "link_quality", "rssi", "tx_power", "hrv", "system_confidence", "aux_adc1",
                      "aux_adc2", "aux_adc3", "status_info", "rog_time"]
SENSOR_SUMMARY_COLUMNS = [
    "hr", "br", "posture", "activity", "peak_accel", "battery_level", "ecg_amplitude", "ecg_noise",
    "hr_confidence", "vertical_min", "vertical_peak", "lateral_min", "lateral_peak", "sagittal_min",
    "sagittal_peak", "br_noise", "br_confidence", "gsr", "link_quality", "rssi", "tx_power", "skin_temp",
    "battery_volts", "br_amplitude", "hrv", "system_confidence", "device_temp", "core_temp", "aux_adc1",
    "aux_adc2", "aux_adc3", "status_info", "rog_time",
]
SENSOR_SUMMARY = _struct(("cohort", _S), ("subject", _S), ("recording", _S), ("time", _S),
                         *[(c, _I if c in SENSOR_INT_COLUMNS else _D) for c in SENSOR_SUMMARY_COLUMNS])
WAVEFORMS = _struct(("cohort", _S), ("subject", _S), ("recording", _S), ("channel", _S), ("time", _S),
                    ("vertical", _D), ("lateral", _D), ("sagittal", _D), ("breathing", _D), ("ecg", _D))

SCHEMAS = {
    "films": FILMS, "film_ratings": FILM_RATINGS, "listing_pages": LISTING_PAGES, "listing_crawls": LISTING_PAGES, "counties": COUNTIES,
    "artists": ARTISTS, "artist_plays": ARTIST_PLAYS, "artist_pages": ARTIST_PAGES,
    "preferences": PREFERENCES, "glucose_log": GLUCOSE_LOG, "food_log": FOOD_LOG,
    "sensor_summary": SENSOR_SUMMARY, "waveforms": WAVEFORMS,
}
