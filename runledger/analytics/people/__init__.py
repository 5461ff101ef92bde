"""User analytics: roles, access, cohorts and teams."""
