"""Tests: jobs against DuckDB SQL, brute-force Python, round trips and plan properties."""
