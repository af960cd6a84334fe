SELECT stay.*, procedure_category FROM $base_cohort stay JOIN $primary_procedure_categories USING (admission_id)
