"""Sources and sinks: named tables, CSV extracts, stored predictions, merged tables and reports."""
