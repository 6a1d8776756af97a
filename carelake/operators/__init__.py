"""Pure DataFrame -> DataFrame operators: no actions, no writes."""
