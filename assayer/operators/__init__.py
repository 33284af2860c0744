"""Set-oriented operators: measure, judge, rank, gate, store, views, backtests."""
