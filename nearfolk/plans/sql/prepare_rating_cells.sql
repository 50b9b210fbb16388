-- Support-filtered mean cells.
{prepared_cells}
