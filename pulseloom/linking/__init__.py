"""Link frames and requests to patients and encounters using each bed's occupancy history."""
