FROM ({{rule_outcomes}}) WHERE rule_points < 100
