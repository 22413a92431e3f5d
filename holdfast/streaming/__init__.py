"""Streaming updates to the most volatile monthly metrics between full rebuilds."""
