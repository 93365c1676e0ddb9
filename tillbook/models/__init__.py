"""Models trained on historical data: demand, line amounts, product segments, upload anomalies."""
