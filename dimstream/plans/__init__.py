"""Plans for the user and country dimensions, event analytics and the daily
activity report, as lazy DataFrame transforms; the ``*_sql`` modules state
the same results in DuckDB SQL for testing."""
