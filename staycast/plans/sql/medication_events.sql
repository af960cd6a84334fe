-- Medication events with their two time differences. The list holds the statuses that mean "given".
SELECT *, epoch_us(chart_time) - epoch_us(scheduletime) AS delay,
       epoch_us(storetime) - epoch_us(chart_time) AS recording,
       list_contains([
           'Administered',
           'Administered Bolus from IV Drip',
           'Administered in Other Location',
           'Applied',
           'Applied in Other Location',
           'Delayed Administered',
           'Delayed Applied',
           'Partial Administered',
           'Started',
           'Started in Other Location',
           'Restarted',
           'Restarted in Other Location',
           'Removed Existing / Applied New',
           'Removed Existing / Applied New in Other Location'
       ], event_txt) AS given
FROM emar
