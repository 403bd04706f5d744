"""Reusable distributed operators built from DataFrame primitives."""
