from datetime import datetime
from decimal import Decimal

from fleetgauge.plans import jobs
from tests.rows import job, run, session
from tests.support import assert_rows


def schedule(schedule_id, freq_type, freq_interval=0, **values):
    time_fields = {
        "active_start_time": 70_500,
        "active_end_time": 235_959,
        "next_run_date": 0,
        "next_run_time": 0,
    }
    recurrence_fields = {
        "freq_recurrence_factor": 2,
        "freq_subday_type": 0,
        "freq_subday_interval": 15,
    }
    return {
        "schedule_id": schedule_id,
        "enabled": 1,
        "freq_type": freq_type,
        "freq_interval": freq_interval,
        **time_fields,
        **recurrence_fields,
        **values,
    }


def test_schedule_descriptions(spark, landing):
    schedules = [
        schedule(1, 8, 67, freq_subday_type=1),
        schedule(2, 8, 0, freq_subday_type=4),
        schedule(3, 32, 10, freq_relative_interval=16),
        schedule(4, 32, 11, freq_relative_interval=1),
        schedule(5, 64),
    ]
    assert_rows(
        jobs.schedule_descriptions(
            spark, landing.land(agent_jobs=[job("j", schedules=schedules), job("bare")])
        ),
        "occurs_detail frequency",
        [
            ("Every 2 weeks(s) on Sunday, Monday, Saturday", "Occurs once at 07:05:00"),
            (
                "Every 2 weeks(s) on ",
                "Occurs every 15 Minute(s) between 07:05:00 and 23:59:59",
            ),
            ("The Last Weekend Day of every 2 month(s)", ""),
            (None, ""),
            ("", ""),
        ],
    )


def test_next_run_and_average_duration(spark, landing):
    history = [
        run(20240101, 0, duration=11_200),
        run(20240101, 0, duration=1_000_001),
        run(20240101, 0, duration=5, step_id=1),
    ]
    schedules = [
        schedule(1, 4, next_run_date=20240310, next_run_time=23_005),
        schedule(2, 3, enabled=0),
    ]
    agent_jobs = [
        job("busy", schedules=schedules, run_history=history),
        job("bare"),
        job("hidden", category=None),
    ]
    avg_duration = Decimal("182160.50")
    assert_rows(
        jobs.job_schedule_report(spark, landing.land(agent_jobs=agent_jobs)),
        "job_name scheduled occurs next_run avg_duration_s",
        [
            ("busy", "Yes", "Daily", datetime(2024, 3, 10, 2, 30, 5), avg_duration),
            ("busy", "No", "", datetime(1900, 1, 1), avg_duration),
            ("bare", "No", "", None, None),
        ],
    )


def test_retains_agent_sessions_with_unmatched_job_or_step(spark, landing):
    def build_agent_session(session_id, hex_digit, step_id):
        return session(
            session_id,
            program_name=f"SQLAgent - TSQL JobStep (Job 0x{hex_digit * 32} : Step {step_id})",
        )

    steps = [
        {
            "step_id": 1,
            "step_name": "load",
            "subsystem": "TSQL",
            "command": "a\x00\x07\tb",
        }
    ]
    folder = landing.land(
        session_samples=[
            build_agent_session(1, "a", 1),
            build_agent_session(2, "A", 2),
            build_agent_session(3, "B", 1),
            session(4, program_name="sqlagent"),
            session(5),
        ],
        agent_jobs=[
            job("nightly", job_id="AAAAAAAA-AAAA-AAAA-AAAA-AAAAAAAAAAAA", steps=steps)
        ],
    )
    assert_rows(
        jobs.agent_job_sessions(spark, folder),
        "session_id step_id job_name command",
        [
            (1, 1, "nightly", "a?\tb"),
            (2, 2, "nightly", None),
            (3, 1, None, None),
            (4, None, None, None),
        ],
    )


def test_forecasts_scheduled_run_dates(spark, landing):
    def build_schedule(freq_type, freq_interval, next_run_date, **values):
        return schedule(
            1, freq_type, freq_interval, next_run_date=next_run_date, **values
        )

    cases = {
        "once": (build_schedule(1, 0, 20240229), [(2, 29)]),
        "every 20th day": (build_schedule(4, 20, 20240125), [(2, 14), (3, 5), (3, 25)]),
        "ends of every 5th week": (
            build_schedule(8, 65, 20240203, freq_recurrence_factor=5),
            [(2, 3), (3, 3), (3, 9)],
        ),
        "on the 30th": (
            build_schedule(16, 30, 20240101, freq_recurrence_factor=0),
            [(3, 30)],
        ),
        "last weekday": (
            build_schedule(32, 9, 20231115, freq_relative_interval=16),
            [(3, 29)],
        ),
        "second weekend day": (
            build_schedule(32, 10, 20231201, freq_relative_interval=2),
            [(2, 4)],
        ),
        "no such place": (build_schedule(32, 1, 20240201), []),
        "when idle": (build_schedule(128, 1, 20240201), []),
        "not scheduled": (build_schedule(4, 1, 0), []),
        "disabled": (build_schedule(4, 1, 20240201, enabled=0), []),
        "later": (build_schedule(4, 1, 20240401), []),
    }
    agent_jobs = [
        job("j", server_name=name, schedules=[case[0]]) for name, case in cases.items()
    ]
    folder = landing.land(
        agent_jobs=[
            *agent_jobs,
            job("off", enabled=0, schedules=[build_schedule(4, 1, 20240201)]),
        ]
    )
    expected = [
        (name, datetime(2024, *day, 7), 1)
        for name, (_, days) in cases.items()
        for day in days
    ]
    forecast_df = jobs.job_start_forecast(spark, folder, until=datetime(2024, 4, 1))
    assert_rows(forecast_df, "server_name hour_start starts", expected)


def test_forecasts_hourly_starts_for_subday_schedules(spark, landing):
    def build_subday_schedule(subday_type, subday_interval, start_time, end_time):
        time_fields = {
            "active_start_time": start_time,
            "active_end_time": end_time,
            "next_run_date": 20240201,
        }
        return schedule(
            1,
            1,
            freq_subday_type=subday_type,
            freq_subday_interval=subday_interval,
            **time_fields,
        )

    every_15_minutes = build_subday_schedule(4, 15, 73_000, 90_000)
    end_before_start = build_subday_schedule(8, 1, 80_000, 10_000)
    agent_jobs = [
        job("a", schedules=[every_15_minutes, end_before_start]),
        job("b", schedules=[build_subday_schedule(2, 0, 85_958, 235_959)]),
    ]
    forecast_window = datetime(2024, 2, 1, 7, 30, 0, 1), datetime(2024, 2, 1, 10, 0, 5)
    expected = [(7, 1, 1), (8, 7, 2), (9, 3_601, 2), (10, 5, 1)]
    assert_rows(
        jobs.job_start_forecast(
            spark, landing.land(agent_jobs=agent_jobs), *forecast_window
        ),
        "hour_start starts jobs",
        [(datetime(2024, 2, 1, hour), *counts) for hour, *counts in expected],
    )
