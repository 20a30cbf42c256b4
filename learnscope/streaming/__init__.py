"""Incrementally update results from tables read as streams.

Rows can arrive more than a year late, so no stream uses a watermark. Results are independent of
arrival order, batch sizes and restarts.
"""
