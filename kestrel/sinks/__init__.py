"""Writers: tables, change logs of running totals, and message topics."""
