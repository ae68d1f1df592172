{crew_changes}
