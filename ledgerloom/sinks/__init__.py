"""Writers: aligned partitioned appends, table replacement, exports."""
