{purchases}
