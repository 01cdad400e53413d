"""Jobs that write to the warehouse: loads, model build, refresh and table maintenance."""
