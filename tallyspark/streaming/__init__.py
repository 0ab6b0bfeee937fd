"""Structured Streaming jobs over the order change feed."""

from tallyspark.streaming.order_state import OrderStateStream

__all__ = ["OrderStateStream"]
