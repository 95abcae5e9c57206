"""Forecast jobs from candles to errors, on made-up weekday closes with gaps."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from quotepanel.plans import forecasting
from tests import builders as b

DAYS = 1460
AS_OF = b.at(b.DAY0 + dt.timedelta(days=DAYS), 5)


def _folder(spark, path, series):
    """``series`` maps a figi to its close on day t of the period."""
    rows = [b.candle(figi, b.DAY0 + dt.timedelta(days=t), close(t)) for figi, close in series.items()
            for t in range(DAYS) if (b.DAY0 + dt.timedelta(days=t)).weekday() < 5]
    b.candles(spark, rows).write.parquet(f"{path}/candles.parquet")
    b.instruments(spark, [(f, f"Name {f}", "rub", "stock") for f in series]).write.parquet(f"{path}/instruments.parquet")
    return str(path)


def _season(t):
    return 100 + 0.05 * t + 5 * math.sin(2 * math.pi * t / 365.25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # The last third of B's days has no closes, so its study ends where they end.
    return _folder(spark, tmp_path_factory.mktemp("closes"), {"A": _season, "B": lambda t: None if t > 900 and t % 7 else _season(t)})


def test_both_models_of_the_study_see_the_same_days(spark, folder):
    study = forecasting.stock_forecast_holdout_job(spark, folder, AS_OF, DAYS).collect()
    errors = {r.figi: r for r in forecasting.forecast_holdout_error_job(spark, folder, AS_OF, DAYS).collect()}
    assert set(errors) == {"A", "B"}
    for figi, row in errors.items():
        train, test = ([r for r in study if r.figi == figi and r.split == s] for s in ("train", "test"))
        assert max(r.ds for r in train) < min(r.ds for r in test) and abs(len(test) / (len(test) + len(train)) - 0.2) < 0.01
        slope, start = np.polyfit([r.ds.toordinal() - 738_000 for r in train], [r.y for r in train], 1)
        assert row.n_test == len(test)
        assert row.mae_full == pytest.approx(np.mean([abs(r.y - r.yhat) for r in test]))
        assert row.mae_trend == pytest.approx(np.mean([abs(r.y - start - slope * (r.ds.toordinal() - 738_000)) for r in test]), rel=1e-6)
    assert errors["A"].full_beats_trend


def test_predictions_bands_and_comparison_agree(spark, folder):
    args = dict(as_of=AS_OF, days=DAYS)
    bands = {(r.figi, r.ds): r for r in forecasting.forecast_interval_job(spark, folder, **args).collect()}
    plain = {(r.figi, r.ds): r.yhat for r in forecasting.forecast_predict_job(spark, folder, **args).collect()}
    assert plain == {k: r.yhat for k, r in bands.items()}
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in bands.values())
    frame = {(r.figi, r.ds) for r in forecasting.future_frame_job(spark, folder, **args).collect()}
    assert frame == set(plain)
    lined_up = forecasting.forecast_vs_actual_job(spark, folder, **args).collect()
    assert {(r.figi, r.ds): r.yhat for r in lined_up if r.yhat is not None} == plain
    ahead = [r for r in lined_up if r.figi == "A" and r.split == "test" and r.yhat is not None]
    assert ahead and np.mean([abs(r.y - r.yhat) for r in ahead]) < 1


def test_boards_rank_steeper_lines_higher(spark, tmp_path):
    steps = [0.02 * i for i in range(1, 11)]
    folder = _folder(spark, tmp_path, {f"F{i}": (lambda t, a=a: 100 + a * t) for i, a in enumerate(steps)} | {"gone": lambda t: 5.0 + t if t < 1400 else None})
    boards = forecasting.forecast_boards_job(spark, folder, as_of=AS_OF, days=DAYS, k=8).orderBy("rank").collect()
    growth = sorted(((100 + a * (DAYS + 29)) / (100 + a * (DAYS - 1)), f"F{i}") for i, a in enumerate(steps))
    assert [r.figi for r in boards] == [f for _, f in growth[::-1]][:8]
    assert all((r.target_dt - r.last_dt).days == 30 for r in boards)
