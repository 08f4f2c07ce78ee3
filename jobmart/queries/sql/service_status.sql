SELECT status_desc FROM services WHERE starts_with(lower(servicename), 'scheduler')
