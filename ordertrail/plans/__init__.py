"""Jobs that assemble the operators: the order fact table, its corrected variant and refresh."""
