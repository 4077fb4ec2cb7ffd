"""Streaming jobs that update tables as files arrive and produce the same rows as their batch equivalents.

Rows can arrive years late and must not be dropped, so there are no watermarks. Instead, all state
is merged by min, max or set union, which makes updates order-independent and idempotent.
"""
