"""Reusable Column expressions: dates, money, fact measures and the metric dictionary."""
