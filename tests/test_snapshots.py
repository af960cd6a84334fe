"""Tests for midnight snapshots of stays, using synthetic events on day boundaries."""

from staycast.operators.snapshots import build_daily_snapshots
from staycast.sources.schemas import ADMISSION, EMAR, PROCEDURES, SERVICE
from tests.support import at, frame


def make_snapshots(
    spark, admission_time: str, discharge_time: str, emar=(), procedures=(), service=()
):
    stay = {"admission_time": at(admission_time), "discharge_time": at(discharge_time)}
    tables = {ADMISSION: [stay], EMAR: emar, PROCEDURES: procedures, SERVICE: service}
    dfs = (
        frame(spark, table, [row | {"admission_id": "s"} for row in rows])
        for table, rows in tables.items()
    )
    return build_daily_snapshots(*dfs)


def test_snapshot_includes_only_previously_recorded_events(spark):
    status_by_storetime = {
        "2015-12-01": "Started",
        "2016-01-01": None,
        "2016-01-01 23:59:59.999999": "Started",
    }
    status_by_storetime |= {"2016-01-02": "Started", "2016-01-04": "Started"}
    emar = [
        {"storetime": at(time), "event_txt": status}
        for time, status in status_by_storetime.items()
    ]
    emar.append({"storetime": None, "event_txt": "Started"})
    dates = [
        "2016-01-01",
        "2016-01-01",
        "2016-01-03",
        "2016-1-1",
        "2015-02-30",
        " 2016-01-01",
        None,
    ]
    transfers = [("2016-01-02 08:00:00", service) for service in ("MED", "SURG", None)]
    transfers += [
        ("2016-01-02 07:00:00", "TRAUM"),
        ("2016-01-03", None),
        ("2016-01-01T09:00:00", "ORTHO"),
    ]
    snapshots_df = make_snapshots(
        spark,
        "2016-01-01 22:30",
        "2016-01-05",
        emar,
        [{"chartdate": date} for date in dates],
        [
            {"transfertime": time, "current_service": service}
            for time, service in transfers
        ],
    )
    assert sorted(snapshots_df.collect()) == [
        ("s", at("2016-01-02"), 1.5, 3, 2, 2, 2, None, 72),
        ("s", at("2016-01-03"), 25.5, 4, 3, 1, 2, "SURG", 48),
        ("s", at("2016-01-04"), 49.5, 4, 3, 0, 3, None, 24),
    ]


def test_snapshots_cover_midnights_strictly_within_stays_of_any_length(spark):
    assert make_snapshots(spark, "2016-01-01", "2016-01-02").count() == 0
    assert (
        make_snapshots(spark, "2016-01-01", "9999-12-31 00:00:01").count()
        == (at("9999-12-31") - at("2016-01-01")).days
    )
